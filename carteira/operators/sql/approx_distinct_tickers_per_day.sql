-- Exact rows and distinct tickers per trade date (the estimate must be within 5%).
SELECT data_pregao, count(*) AS n_rows, count(DISTINCT codigo_bovespa) AS n_tickers
FROM portfolio_refined GROUP BY data_pregao
