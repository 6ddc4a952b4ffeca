-- Notifications and records that yield no directory, with the reason.
WITH ev AS (SELECT event_id, event, coalesce(json_valid(event), false) AS ok FROM arrival_events),
w AS (SELECT event_id, CAST(NULL AS INTEGER) AS record_no,
             CASE WHEN NOT ok THEN 'malformed'
                  WHEN json_type(event, '$.Records') IS DISTINCT FROM 'ARRAY' OR json_array_length(event, '$.Records') = 0
                  THEN 'no_records' END AS reason
      FROM ev),
r AS (SELECT event_id, event, unnest(range(CAST(json_array_length(event, '$.Records') AS BIGINT))) AS i
      FROM ev WHERE ok AND json_type(event, '$.Records') = 'ARRAY'),
x AS (SELECT event_id, CAST(i + 1 AS INTEGER) AS record_no,
             json_extract_string(event, '$.Records[' || i || '].s3.bucket.name') AS b,
             json_extract_string(event, '$.Records[' || i || '].s3.object.key') AS k FROM r)
SELECT event_id, record_no, reason FROM w WHERE reason IS NOT NULL
UNION ALL
SELECT event_id, record_no, CASE WHEN b IS NULL OR b = '' THEN 'missing_bucket' ELSE 'missing_key' END AS reason
FROM x WHERE b IS NULL OR b = '' OR k IS NULL OR k = ''
