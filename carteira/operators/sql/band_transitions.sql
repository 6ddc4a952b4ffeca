-- Rows whose quantity band differs from the previous row of their series.
WITH t AS (
  SELECT index_code, codigo_bovespa, data_pregao,
         CASE WHEN quantidade_teorica > 5000000000 THEN 'Muito Alta' WHEN quantidade_teorica > 3000000000 THEN 'Alta'
              WHEN quantidade_teorica > 1000000000 THEN 'Média' ELSE 'Baixa' END AS band,
         row_number() OVER w AS rn
  FROM portfolio_refined WINDOW w AS (PARTITION BY index_code, codigo_bovespa ORDER BY data_pregao NULLS FIRST, segmento NULLS FIRST, nome_acao NULLS FIRST, nome_tipo_acao NULLS FIRST, percentual_participacao_acao NULLS FIRST, percentual_participacao_acumulada NULLS FIRST, quantidade_teorica NULLS FIRST, ano NULLS FIRST, mes NULLS FIRST, dia NULLS FIRST)),
u AS (SELECT *, lag(band) OVER (PARTITION BY index_code, codigo_bovespa ORDER BY rn) AS previous_band FROM t)
SELECT index_code, codigo_bovespa, data_pregao, previous_band, band FROM u
WHERE previous_band IS NOT NULL AND band <> previous_band
