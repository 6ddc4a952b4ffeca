-- Per index and trade date, rows and distinct tickers whose quantity differs from their series' previous row.
WITH t AS (SELECT *, lag(quantidade_teorica) OVER w AS previous_quantity FROM portfolio_refined WINDOW w AS (PARTITION BY index_code, codigo_bovespa ORDER BY data_pregao NULLS FIRST, segmento NULLS FIRST, nome_acao NULLS FIRST, nome_tipo_acao NULLS FIRST, percentual_participacao_acao NULLS FIRST, percentual_participacao_acumulada NULLS FIRST, quantidade_teorica NULLS FIRST, ano NULLS FIRST, mes NULLS FIRST, dia NULLS FIRST))
SELECT index_code, data_pregao, count(*) AS n_changes, count(DISTINCT codigo_bovespa) AS n_tickers
FROM t WHERE previous_quantity IS NOT NULL AND quantidade_teorica IS NOT NULL AND quantidade_teorica <> previous_quantity
GROUP BY index_code, data_pregao
