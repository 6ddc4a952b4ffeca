-- The analysis report: 20 heaviest names by mean weight with spreads.
WITH s AS (
  SELECT nome_acao,
         CAST(sum(percentual_participacao_acao) AS DOUBLE) / count(percentual_participacao_acao) AS percentual_participacao_acao_mean,
         stddev_samp(CAST(percentual_participacao_acao AS DOUBLE)) AS percentual_participacao_acao_std,
         CAST(sum(quantidade_teorica) AS DOUBLE) / count(quantidade_teorica) AS quantidade_teorica_mean,
         stddev_samp(CAST(quantidade_teorica AS DOUBLE)) AS quantidade_teorica_std
  FROM portfolio_refined WHERE nome_acao IS NOT NULL GROUP BY nome_acao)
SELECT CAST(row_number() OVER (ORDER BY percentual_participacao_acao_mean DESC NULLS LAST, nome_acao) AS INTEGER) AS rank, *
FROM s ORDER BY rank LIMIT 20
