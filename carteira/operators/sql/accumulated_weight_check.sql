-- Rows whose source accumulated weight disagrees with the running sum in their snapshot.
WITH t AS (
  SELECT *,
    sum(percentual_participacao_acao) OVER w AS s,
    count(*) FILTER (WHERE percentual_participacao_acao IS NULL) OVER w AS nulls
  FROM portfolio_refined
  WINDOW w AS (PARTITION BY index_code, ano, mes, dia, data_pregao
               ORDER BY codigo_bovespa NULLS FIRST, segmento NULLS FIRST, nome_acao NULLS FIRST, nome_tipo_acao NULLS FIRST,
                        percentual_participacao_acao NULLS FIRST, percentual_participacao_acumulada NULLS FIRST,
                        quantidade_teorica NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
u AS (SELECT *, CAST(CASE WHEN nulls = 0 THEN s END AS DECIMAL(28,3)) AS running FROM t)
SELECT index_code, data_pregao, ano, mes, dia, codigo_bovespa, percentual_participacao_acumulada, running
FROM u WHERE percentual_participacao_acumulada IS NULL OR running IS NULL OR percentual_participacao_acumulada <> running
