-- Largest-three weight share and Herfindahl index per index and trade date.
WITH r AS (
  SELECT index_code, data_pregao, percentual_participacao_acao AS w,
         row_number() OVER (PARTITION BY index_code, data_pregao ORDER BY percentual_participacao_acao DESC NULLS LAST) AS rn
  FROM portfolio_refined)
SELECT index_code, data_pregao, count(w) AS n_weighted,
       CAST(sum(w) FILTER (WHERE rn <= 3) AS DECIMAL(28,3)) AS top3_weight,
       sum(power(CAST(w AS DOUBLE) / 100.0, 2)) AS hhi
FROM r GROUP BY index_code, data_pregao
