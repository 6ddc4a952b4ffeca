-- The first 20 refined rows in a fixed order.
SELECT CAST(row_number() OVER (ORDER BY index_code NULLS FIRST, data_pregao NULLS FIRST, codigo_bovespa NULLS FIRST,
            segmento NULLS FIRST, nome_acao NULLS FIRST, nome_tipo_acao NULLS FIRST, percentual_participacao_acao NULLS FIRST,
            percentual_participacao_acumulada NULLS FIRST, quantidade_teorica NULLS FIRST, ano NULLS FIRST, mes NULLS FIRST,
            dia NULLS FIRST) AS INTEGER) AS rank, *
FROM portfolio_refined ORDER BY rank LIMIT 20
