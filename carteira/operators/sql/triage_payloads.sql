-- Status of every payload: ok, empty or malformed, with the result count.
WITH t AS (
  SELECT payload_id, index_code, snapshot_date, payload,
    CASE WHEN NOT coalesce(json_valid(payload), false) OR json_type(payload) <> 'OBJECT' THEN 'malformed'
         WHEN json_type(payload, '$.results') IS DISTINCT FROM 'ARRAY' OR json_array_length(payload, '$.results') = 0 THEN 'empty'
         ELSE 'ok' END AS status
  FROM portfolio_payloads)
SELECT payload_id, index_code, snapshot_date, status,
       CAST(CASE status WHEN 'ok' THEN json_array_length(payload, '$.results') WHEN 'empty' THEN 0 END AS INTEGER) AS n_results
FROM t
