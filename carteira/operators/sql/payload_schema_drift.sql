-- Record keys outside the expected seven, and expected keys missing from elements.
WITH ok AS (SELECT payload_id, payload FROM portfolio_payloads WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.results') = 'ARRAY' AND json_array_length(payload, '$.results') > 0),
e AS (SELECT payload_id, json_extract(payload, '$.results[' || i || ']') AS el
      FROM (SELECT payload_id, payload, unnest(range(CAST(json_array_length(payload, '$.results') AS BIGINT))) AS i FROM ok)),
o AS (SELECT payload_id, json_keys(el) AS ks FROM e WHERE json_type(el) = 'OBJECT'),
x AS (SELECT unnest(['segment', 'cod', 'asset', 'type', 'part', 'partAcum', 'theoricalQty']) AS k)
SELECT payload_id, k AS key_name, 'unexpected' AS issue, count(*) AS n_elements
FROM (SELECT payload_id, unnest(ks) AS k FROM o) WHERE k NOT IN (SELECT k FROM x) GROUP BY payload_id, k
UNION ALL
SELECT o.payload_id, x.k AS key_name, 'missing' AS issue, count(*) AS n_elements
FROM o, x WHERE NOT list_contains(o.ks, x.k) GROUP BY o.payload_id, x.k
