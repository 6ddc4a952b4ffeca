-- Each refined row with exact differences against its series' previous row.
SELECT *, CAST(quantidade_teorica - lag(quantidade_teorica) OVER w AS DECIMAL(19,0)) AS variacao_quantidade_teorica,
       CAST(percentual_participacao_acao - lag(percentual_participacao_acao) OVER w AS DECIMAL(19,3))
         AS variacao_percentual_participacao_acao_anterior
FROM portfolio_refined WINDOW w AS (PARTITION BY index_code, codigo_bovespa ORDER BY data_pregao NULLS FIRST, segmento NULLS FIRST, nome_acao NULLS FIRST, nome_tipo_acao NULLS FIRST, percentual_participacao_acao NULLS FIRST, percentual_participacao_acumulada NULLS FIRST, quantidade_teorica NULLS FIRST, ano NULLS FIRST, mes NULLS FIRST, dia NULLS FIRST)
