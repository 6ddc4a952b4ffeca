-- Each pair's daily close against its previous quoted day.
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
  FROM x),
c AS (SELECT pair, day, last(price ORDER BY fetched_at, page_id) AS close FROM p WHERE price IS NOT NULL GROUP BY pair, day),
l AS (SELECT *, lag(day) OVER (PARTITION BY pair ORDER BY day) AS previous_day,
             lag(close) OVER (PARTITION BY pair ORDER BY day) AS previous_close FROM c)
SELECT pair, day, close, previous_day, previous_close, close - previous_close AS change,
       CASE WHEN previous_close <> 0 THEN (close - previous_close) / previous_close * 100 END AS change_pct
FROM l
