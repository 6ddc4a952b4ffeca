-- Half the weight that moved between tickers from one date of an index to the next.
WITH kept AS (
  SELECT index_code, data_pregao, sum(percentual_participacao_acao) AS total FROM portfolio_refined GROUP BY ALL
  HAVING count(*) = count(codigo_bovespa) AND count(*) = count(percentual_participacao_acao) AND sum(percentual_participacao_acao) <> 0),
dates AS (SELECT *, lag(data_pregao) OVER (PARTITION BY index_code ORDER BY data_pregao) AS previous_date FROM kept),
share AS (
  SELECT r.index_code, r.data_pregao, codigo_bovespa, 100 * CAST(sum(percentual_participacao_acao) AS DOUBLE) / CAST(any_value(total) AS DOUBLE) AS share
  FROM portfolio_refined r JOIN kept USING (index_code, data_pregao) GROUP BY ALL),
sides AS (
  SELECT d.index_code, d.data_pregao, codigo_bovespa, share FROM dates d JOIN share s USING (index_code, data_pregao)
  UNION ALL
  SELECT d.index_code, d.data_pregao, codigo_bovespa, -share FROM dates d JOIN share s ON s.index_code = d.index_code AND s.data_pregao = d.previous_date),
moved AS (SELECT index_code, data_pregao, codigo_bovespa, abs(sum(share)) AS moved FROM sides GROUP BY ALL)
SELECT index_code, data_pregao, any_value(previous_date) AS previous_date, round(sum(moved) / 2, 6) AS turnover
FROM moved JOIN dates USING (index_code, data_pregao) WHERE previous_date IS NOT NULL GROUP BY index_code, data_pregao
