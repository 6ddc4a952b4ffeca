-- Notification counts and first/last delivery per directory.
WITH ev AS (SELECT event_id, received_at, event FROM arrival_events WHERE json_valid(event) AND json_type(event, '$.Records') = 'ARRAY'),
r AS (SELECT event_id, received_at, event, unnest(range(CAST(json_array_length(event, '$.Records') AS BIGINT))) AS i FROM ev),
x AS (SELECT event_id, received_at, i,
             json_extract_string(event, '$.Records[' || i || '].s3.bucket.name') AS b,
             json_extract_string(event, '$.Records[' || i || '].s3.object.key') AS k FROM r),
d AS (SELECT event_id, received_at, 's3://' || b || '/' ||
             CASE WHEN strpos(dk, '/') > 0 THEN regexp_replace(dk, '/[^/]*$', '') ELSE '' END || '/' AS directory
      FROM (SELECT *, url_decode(replace(k, '+', ' ')) AS dk FROM x
            WHERE b IS NOT NULL AND b <> '' AND k IS NOT NULL AND k <> ''))
SELECT directory, count(*) AS n_records, count(DISTINCT event_id) AS n_events,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM d GROUP BY directory
