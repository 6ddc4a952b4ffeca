-- Rows per trade date and quantity band.
SELECT data_pregao,
       CASE WHEN quantidade_teorica > 5000000000 THEN 'Muito Alta'
            WHEN quantidade_teorica > 3000000000 THEN 'Alta'
            WHEN quantidade_teorica > 1000000000 THEN 'Média'
            ELSE 'Baixa' END AS band,
       count(*) AS n_rows
FROM portfolio_refined GROUP BY ALL
