-- Runs of days without a snapshot, found by listing every day of each index's calendar.
WITH keys AS (SELECT index_code, ano, mes, dia FROM portfolio_raw UNION SELECT index_code, ano, mes, dia FROM portfolio_refined),
snap AS (
  SELECT DISTINCT index_code,
         CASE WHEN regexp_matches(ano, '^[0-9]{4}$') AND regexp_matches(mes, '^[0-9]{1,2}$') AND regexp_matches(dia, '^[0-9]{1,2}$')
              THEN TRY(make_date(CAST(ano AS INTEGER), CAST(mes AS INTEGER), CAST(dia AS INTEGER))) END AS day
  FROM keys),
pay AS (
  SELECT index_code, snapshot_date AS day,
         bool_or(CASE WHEN NOT json_valid(payload) THEN false WHEN json_type(payload) <> 'OBJECT' THEN false
                      WHEN json_type(payload, '$.results') = 'ARRAY' THEN json_array_length(payload, '$.results') > 0 ELSE false END) AS ok
  FROM portfolio_payloads GROUP BY ALL),
bounds AS (
  SELECT index_code, min(day) AS lo, max(day) AS hi
  FROM (SELECT index_code, day FROM snap WHERE day IS NOT NULL UNION ALL SELECT index_code, day FROM pay WHERE day IS NOT NULL) GROUP BY 1),
due AS (SELECT index_code, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds),
gone AS (
  SELECT index_code, day, coalesce(ok, false) AS ok, day - CAST(row_number() OVER (PARTITION BY index_code ORDER BY day) AS INTEGER) AS run
  FROM due ANTI JOIN snap USING (index_code, day) LEFT JOIN pay USING (index_code, day))
SELECT index_code, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days, count(*) FILTER (ok) AS n_fillable
FROM gone GROUP BY index_code, run
