-- Raw rows that fail a refining check, with the first failing check.
WITH t AS (
  SELECT *,
    CASE
      WHEN cod IS NULL OR regexp_matches(cod, '^\s*$') THEN 'missing_ticker'
      WHEN NOT (regexp_matches(ano, '^[0-9]{4}$') AND regexp_matches(mes, '^[0-9]{1,2}$') AND regexp_matches(dia, '^[0-9]{1,2}$'))
           OR TRY(make_date(CAST(ano AS INTEGER), CAST(mes AS INTEGER), CAST(dia AS INTEGER))) IS NULL THEN 'bad_date'
      WHEN part IS NULL OR NOT regexp_matches(replace(part, ',', '.'), '^\s*[+-]?([0-9]{1,15}(\.[0-9]*)?|\.[0-9]+)\s*$') THEN 'bad_weight'
      WHEN theoricalQty IS NULL OR NOT regexp_matches(replace(theoricalQty, '.', ''), '^\s*[+-]?[0-9]{1,18}\s*$') THEN 'bad_quantity'
    END AS reason
  FROM portfolio_raw)
SELECT * FROM t WHERE reason IS NOT NULL
