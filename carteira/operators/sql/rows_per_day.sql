-- Rows per non-NULL trade date, largest first.
SELECT data_pregao, count(*) AS n_rows FROM portfolio_refined WHERE data_pregao IS NOT NULL
GROUP BY data_pregao ORDER BY n_rows DESC, data_pregao
