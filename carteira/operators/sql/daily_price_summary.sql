-- First, last, lowest and highest price per pair and UTC day.
WITH v AS (
  SELECT page_id, url, fetched_at,
         regexp_replace(html, '(?is)<!--.*?(-->|\z)|<script\b[^>]*>.*?(</script\s*>|\z)|<style\b[^>]*>.*?(</style\s*>|\z)', '', 'g') AS h
  FROM quote_pages),
x AS (
  SELECT page_id, url, fetched_at,
         CASE WHEN regexp_matches(h, '(?is)<div\s[^>]*?data-test\s*=\s*("(?-i:instrument-price-last)"|''(?-i:instrument-price-last)'')[^>]*>')
              THEN regexp_replace(regexp_extract(h,
                     '(?is)<div\s[^>]*?data-test\s*=\s*("(?-i:instrument-price-last)"|''(?-i:instrument-price-last)'')[^>]*>(.*?)(</div\s*>|\z)', 2),
                   '<[^>]*>', '', 'g') END AS raw_text
  FROM v),
p AS (
  SELECT *, TRY_CAST(NULLIF(regexp_extract(replace(replace(raw_text, '.', ''), ',', '.'),
                    '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') AS DOUBLE) AS price,
         regexp_extract(url, '/crypto/([^?]*)', 1) AS pair,
         CAST(timezone('UTC', fetched_at) AS DATE) AS day
  FROM x)
SELECT pair, day, count(*) AS n_pages, count(price) AS n_prices,
       first(price ORDER BY fetched_at, page_id) FILTER (WHERE price IS NOT NULL) AS first_price,
       last(price ORDER BY fetched_at, page_id) FILTER (WHERE price IS NOT NULL) AS last_price,
       min(price) AS min_price, max(price) AS max_price
FROM p GROUP BY pair, day
