-- Exact nearest-rank quantiles of weight per share type (the approximate job must land within 1% rank).
WITH r AS (
  SELECT nome_tipo_acao, percentual_participacao_acao AS w,
         row_number() OVER (PARTITION BY nome_tipo_acao ORDER BY percentual_participacao_acao) AS rk,
         count(percentual_participacao_acao) OVER (PARTITION BY nome_tipo_acao) AS n
  FROM portfolio_refined WHERE percentual_participacao_acao IS NOT NULL),
t AS (SELECT DISTINCT nome_tipo_acao FROM portfolio_refined)
SELECT t.nome_tipo_acao, coalesce(max(n), 0) AS n_weights,
       max(w) FILTER (WHERE rk = ceil(0.5 * n)) AS p50,
       max(w) FILTER (WHERE rk = ceil(0.9 * n)) AS p90,
       max(w) FILTER (WHERE rk = ceil(0.99 * n)) AS p99
FROM t LEFT JOIN r ON t.nome_tipo_acao IS NOT DISTINCT FROM r.nome_tipo_acao GROUP BY t.nome_tipo_acao
