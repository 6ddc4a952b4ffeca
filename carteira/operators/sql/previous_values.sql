-- Each refined row with its series' previous quantity and weight.
SELECT *, lag(quantidade_teorica) OVER w AS quantidade_teorica_anterior,
       lag(percentual_participacao_acao) OVER w AS percentual_participacao_acao_anterior
FROM portfolio_refined WINDOW w AS (PARTITION BY index_code, codigo_bovespa ORDER BY data_pregao NULLS FIRST, segmento NULLS FIRST, nome_acao NULLS FIRST, nome_tipo_acao NULLS FIRST, percentual_participacao_acao NULLS FIRST, percentual_participacao_acumulada NULLS FIRST, quantidade_teorica NULLS FIRST, ano NULLS FIRST, mes NULLS FIRST, dia NULLS FIRST)
