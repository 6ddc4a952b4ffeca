-- The three heaviest rows of each index on each trade date.
WITH t AS (
  SELECT index_code, data_pregao, codigo_bovespa, nome_acao, percentual_participacao_acao,
         CAST(row_number() OVER (PARTITION BY index_code, data_pregao
              ORDER BY percentual_participacao_acao DESC, codigo_bovespa NULLS FIRST, segmento NULLS FIRST,
                       nome_acao NULLS FIRST, nome_tipo_acao NULLS FIRST, percentual_participacao_acumulada NULLS FIRST,
                       quantidade_teorica NULLS FIRST, ano NULLS FIRST, mes NULLS FIRST, dia NULLS FIRST) AS INTEGER) AS rank
  FROM portfolio_refined WHERE percentual_participacao_acao IS NOT NULL)
SELECT index_code, data_pregao, rank, codigo_bovespa, nome_acao, percentual_participacao_acao FROM t WHERE rank <= 3
