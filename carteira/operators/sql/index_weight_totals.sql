-- Constituents and total weight per index and trade date.
SELECT index_code, data_pregao, count(*) AS n_rows,
       count(*) FILTER (WHERE percentual_participacao_acao IS NULL) AS n_null_weight,
       CAST(sum(percentual_participacao_acao) AS DECIMAL(28,3)) AS total_weight,
       CAST(abs(sum(percentual_participacao_acao) - 100) AS DECIMAL(29,3)) AS off_by
FROM portfolio_refined GROUP BY index_code, data_pregao
