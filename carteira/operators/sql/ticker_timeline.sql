-- Daily means of each ticker over all indexes, their changes, gaps and moving average.
-- Whole numbers keep the means exact: halves are rounded away from zero (all values are positive).
WITH s AS (
  SELECT codigo_bovespa, data_pregao, count(DISTINCT index_code) AS n_indexes,
         CAST(sum(CAST(percentual_participacao_acao * 1000 AS HUGEINT)) AS HUGEINT) AS ws, count(percentual_participacao_acao) AS wn,
         CAST(sum(CAST(quantidade_teorica AS HUGEINT)) AS HUGEINT) AS qs, count(quantidade_teorica) AS qn
  FROM portfolio_refined WHERE codigo_bovespa IS NOT NULL AND data_pregao IS NOT NULL GROUP BY ALL),
m AS (
  SELECT codigo_bovespa, data_pregao, n_indexes,
         CAST((ws * 20000 + wn) // nullif(2 * wn, 0) AS DECIMAL(31,0)) AS w, CAST((qs * 20000 + qn) // nullif(2 * qn, 0) AS HUGEINT) AS q FROM s),
t AS (
  SELECT *, lag(w) OVER by_date AS w0, lag(q) OVER by_date AS q0, lag(data_pregao) OVER by_date AS d0,
         CAST(sum(q) OVER last3 AS HUGEINT) AS ms, count(q) OVER last3 AS mn
  FROM m WINDOW by_date AS (PARTITION BY codigo_bovespa ORDER BY data_pregao),
                last3 AS (PARTITION BY codigo_bovespa ORDER BY data_pregao ROWS 2 PRECEDING))
SELECT codigo_bovespa, data_pregao, n_indexes,
       CAST(w AS DECIMAL(22,0)) * 0.0000001 AS media_percentual_participacao_acao, CAST(q AS DECIMAL(22,0)) * 0.0001 AS media_quantidade_teorica,
       CAST(w - w0 AS DECIMAL(22,0)) * 0.0000001 AS variacao_percentual_participacao_acao, CAST(q - q0 AS DECIMAL(22,0)) * 0.0001 AS variacao_quantidade_teorica,
       CAST(data_pregao - d0 AS INTEGER) AS intervalo,
       CAST((2 * ms + mn) // nullif(2 * mn, 0) AS DECIMAL(22,0)) * 0.0001 AS media_movel_quantidade_teorica
FROM t
