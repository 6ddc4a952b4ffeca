-- One raw text row per element of every usable payload's results array.
WITH ok AS (SELECT payload_id, payload FROM portfolio_payloads WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.results') = 'ARRAY' AND json_array_length(payload, '$.results') > 0),
e AS (SELECT payload_id, payload, unnest(range(CAST(json_array_length(payload, '$.results') AS BIGINT))) AS i FROM ok)
SELECT payload_id, CAST(i + 1 AS INTEGER) AS position,
       json_extract_string(payload, '$.results[' || i || '].segment') AS segment,
       json_extract_string(payload, '$.results[' || i || '].cod') AS cod,
       json_extract_string(payload, '$.results[' || i || '].asset') AS asset,
       json_extract_string(payload, '$.results[' || i || '].type') AS type,
       json_extract_string(payload, '$.results[' || i || '].part') AS part,
       json_extract_string(payload, '$.results[' || i || '].partAcum') AS partAcum,
       json_extract_string(payload, '$.results[' || i || '].theoricalQty') AS theoricalQty
FROM e
