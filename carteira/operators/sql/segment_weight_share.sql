-- Per index, trade date and segment: rows, total weight and share of the index's total weight.
WITH s AS (
  SELECT index_code, data_pregao, segmento, count(*) AS n_rows,
         CAST(sum(percentual_participacao_acao) AS DECIMAL(28,3)) AS segment_weight
  FROM portfolio_refined GROUP BY index_code, data_pregao, segmento)
SELECT *, CASE WHEN sum(segment_weight) OVER (PARTITION BY index_code, data_pregao) <> 0
               THEN CAST(segment_weight AS DOUBLE) / CAST(sum(segment_weight) OVER (PARTITION BY index_code, data_pregao) AS DOUBLE) END AS share
FROM s
