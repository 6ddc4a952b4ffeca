-- The 20 largest absolute weight changes against the previous row of each series.
WITH t AS (
  SELECT index_code, codigo_bovespa, data_pregao, percentual_participacao_acao,
         CAST(percentual_participacao_acao - lag(percentual_participacao_acao) OVER w AS DECIMAL(19,3)) AS change
  FROM portfolio_refined WINDOW w AS (PARTITION BY index_code, codigo_bovespa ORDER BY data_pregao NULLS FIRST, segmento NULLS FIRST, nome_acao NULLS FIRST, nome_tipo_acao NULLS FIRST, percentual_participacao_acao NULLS FIRST, percentual_participacao_acumulada NULLS FIRST, quantidade_teorica NULLS FIRST, ano NULLS FIRST, mes NULLS FIRST, dia NULLS FIRST))
SELECT CAST(row_number() OVER (ORDER BY abs(change) DESC, index_code NULLS FIRST, codigo_bovespa NULLS FIRST,
            data_pregao, change, percentual_participacao_acao NULLS FIRST) AS INTEGER) AS rank,
       index_code, codigo_bovespa, data_pregao, percentual_participacao_acao, change
FROM t WHERE change IS NOT NULL ORDER BY rank LIMIT 20
