-- Payload counts by status per snapshot date.
WITH t AS (
  SELECT index_code, snapshot_date,
    CASE WHEN NOT coalesce(json_valid(payload), false) OR json_type(payload) <> 'OBJECT' THEN 'malformed'
         WHEN json_type(payload, '$.results') IS DISTINCT FROM 'ARRAY' OR json_array_length(payload, '$.results') = 0 THEN 'empty'
         ELSE 'ok' END AS status
  FROM portfolio_payloads)
SELECT snapshot_date, count(*) AS n_payloads,
       count(*) FILTER (WHERE status = 'ok') AS n_ok,
       count(*) FILTER (WHERE status = 'empty') AS n_empty,
       count(*) FILTER (WHERE status = 'malformed') AS n_malformed,
       count(DISTINCT index_code) FILTER (WHERE status = 'ok') AS n_indexes_ok
FROM t GROUP BY snapshot_date
