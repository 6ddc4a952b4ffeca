-- Per ticker: first and last date, distinct dates and indexes, rows.
SELECT codigo_bovespa, min(data_pregao) AS first_date, max(data_pregao) AS last_date,
       count(DISTINCT data_pregao) AS n_dates, count(DISTINCT index_code) AS n_indexes, count(*) AS n_rows
FROM portfolio_refined WHERE codigo_bovespa IS NOT NULL GROUP BY codigo_bovespa
