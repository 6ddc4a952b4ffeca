-- Tickers entering and leaving each index between consecutive snapshot dates.
WITH d AS (SELECT DISTINCT index_code, data_pregao FROM portfolio_refined),
p AS (SELECT index_code, data_pregao, lag(data_pregao) OVER (PARTITION BY index_code ORDER BY data_pregao) AS prev FROM d),
m AS (SELECT DISTINCT index_code, data_pregao, codigo_bovespa FROM portfolio_refined WHERE codigo_bovespa IS NOT NULL)
SELECT p.index_code, p.data_pregao, m.codigo_bovespa, 'entered' AS change
FROM p JOIN m ON m.index_code = p.index_code AND m.data_pregao = p.data_pregao
WHERE p.prev IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM m m2 WHERE m2.index_code = p.index_code AND m2.data_pregao = p.prev AND m2.codigo_bovespa = m.codigo_bovespa)
UNION ALL
SELECT p.index_code, p.data_pregao, m.codigo_bovespa, 'left' AS change
FROM p JOIN m ON m.index_code = p.index_code AND m.data_pregao = p.prev
WHERE NOT EXISTS (
  SELECT 1 FROM m m2 WHERE m2.index_code = p.index_code AND m2.data_pregao = p.data_pregao AND m2.codigo_bovespa = m.codigo_bovespa)
