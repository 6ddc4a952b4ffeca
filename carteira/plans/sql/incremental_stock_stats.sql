-- Per-name statistics over all refined rows (what folding in every day must reach).
SELECT nome_acao, count(percentual_participacao_acao) AS n_weights, count(quantidade_teorica) AS n_quantities,
       CAST(sum(percentual_participacao_acao) AS DOUBLE) / count(percentual_participacao_acao) AS percentual_participacao_acao_mean,
       stddev_samp(CAST(percentual_participacao_acao AS DOUBLE)) AS percentual_participacao_acao_std,
       CAST(sum(quantidade_teorica) AS DOUBLE) / count(quantidade_teorica) AS quantidade_teorica_mean,
       stddev_samp(CAST(quantidade_teorica AS DOUBLE)) AS quantidade_teorica_std
FROM portfolio_refined WHERE nome_acao IS NOT NULL GROUP BY nome_acao
