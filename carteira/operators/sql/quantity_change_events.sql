-- Rows whose quantity differs from the previous row of their series.
WITH t AS (SELECT *, lag(quantidade_teorica) OVER w AS previous_quantity FROM portfolio_refined WINDOW w AS (PARTITION BY index_code, codigo_bovespa ORDER BY data_pregao NULLS FIRST, segmento NULLS FIRST, nome_acao NULLS FIRST, nome_tipo_acao NULLS FIRST, percentual_participacao_acao NULLS FIRST, percentual_participacao_acumulada NULLS FIRST, quantidade_teorica NULLS FIRST, ano NULLS FIRST, mes NULLS FIRST, dia NULLS FIRST))
SELECT index_code, codigo_bovespa, data_pregao, previous_quantity, quantidade_teorica,
       CASE WHEN previous_quantity <> 0 THEN CAST(quantidade_teorica AS DOUBLE) / CAST(previous_quantity AS DOUBLE) END AS ratio
FROM t WHERE previous_quantity IS NOT NULL AND quantidade_teorica IS NOT NULL AND quantidade_teorica <> previous_quantity
