-- Landed files that arrived a day or more after the day they describe.
WITH f AS (
  SELECT index_code, ano, mes, dia, landed_at, count(*) AS n_rows,
         CASE WHEN regexp_matches(ano, '^[0-9]{4}$') AND regexp_matches(mes, '^[0-9]{1,2}$') AND regexp_matches(dia, '^[0-9]{1,2}$')
              THEN TRY(make_date(CAST(ano AS INTEGER), CAST(mes AS INTEGER), CAST(dia AS INTEGER))) END AS trade_date
  FROM portfolio_raw GROUP BY index_code, ano, mes, dia, landed_at)
SELECT index_code, trade_date, landed_at, n_rows,
       CAST(CAST(timezone('UTC', landed_at) AS DATE) - trade_date AS INTEGER) AS delay_days
FROM f WHERE trade_date IS NOT NULL AND CAST(timezone('UTC', landed_at) AS DATE) - trade_date >= 1
