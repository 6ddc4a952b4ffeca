-- Sum and exact mean (rounded half up) of quantity and weight per segmento.
WITH g AS (
  SELECT segmento,
         sum(quantidade_teorica) AS s_q, count(quantidade_teorica) AS n_q,
         sum(percentual_participacao_acao) AS s_w, count(percentual_participacao_acao) AS n_w
  FROM portfolio_refined GROUP BY segmento)
SELECT segmento,
       CAST(s_q AS DECIMAL(28,0)) AS total_quantidade_teorica,
       CAST(CAST(sign(s_q) * ((abs(CAST(s_q AS HUGEINT)) * 20000 + n_q) // (2 * n_q)) AS DECIMAL(38,0))
            * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(22,4)) AS media_quantidade_teorica,
       CAST(s_w AS DECIMAL(28,3)) AS total_percentual_participacao_acao,
       CAST(CAST(sign(s_w) * ((abs(CAST(s_w * 1000 AS HUGEINT)) * 20000 + n_w) // (2 * n_w)) AS DECIMAL(38,0))
            * CAST(0.0000001 AS DECIMAL(8,7)) AS DECIMAL(22,7)) AS media_percentual_participacao_acao
FROM g
