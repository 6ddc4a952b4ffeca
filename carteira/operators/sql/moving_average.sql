-- Each refined row with the exact mean quantity of its last 3 series rows, rounded half up to 4 places.
WITH t AS (
  SELECT *, sum(quantidade_teorica) OVER w AS s, count(quantidade_teorica) OVER w AS n
  FROM portfolio_refined WINDOW w AS (PARTITION BY index_code, codigo_bovespa ORDER BY data_pregao NULLS FIRST, segmento NULLS FIRST, nome_acao NULLS FIRST, nome_tipo_acao NULLS FIRST, percentual_participacao_acao NULLS FIRST, percentual_participacao_acumulada NULLS FIRST, quantidade_teorica NULLS FIRST, ano NULLS FIRST, mes NULLS FIRST, dia NULLS FIRST ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
SELECT segmento, codigo_bovespa, nome_acao, nome_tipo_acao, percentual_participacao_acao,
       percentual_participacao_acumulada, quantidade_teorica, index_code, ano, mes, dia, data_pregao,
       CAST(CAST(sign(s) * ((abs(CAST(s AS HUGEINT)) * 20000 + n) // (2 * n)) AS DECIMAL(38,0))
            * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(22,4)) AS media_movel_quantidade_teorica
FROM t
