-- Tickers recorded more than once for one index and snapshot day.
WITH d AS (
  SELECT segmento, codigo_bovespa, nome_acao, nome_tipo_acao, percentual_participacao_acao,
         percentual_participacao_acumulada, quantidade_teorica, index_code, ano, mes, dia, data_pregao, count(*) AS c
  FROM portfolio_refined GROUP BY ALL)
SELECT index_code, codigo_bovespa, ano, mes, dia, sum(c)::BIGINT AS n_rows,
       count(DISTINCT data_pregao) AS n_trade_dates, count(*) AS n_distinct_rows
FROM d GROUP BY index_code, codigo_bovespa, ano, mes, dia HAVING sum(c) > 1
