-- Weight texts with ',' as '.', as decimals with at most 15 integer digits, rounded half up.
SELECT index_code, ano, mes, dia, cod, part, partAcum,
       TRY_CAST(NULLIF(regexp_extract(replace(part, ',', '.'),
                '^\s*([+-]?([0-9]{1,15}(\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') AS DECIMAL(18,3)) AS percentual_participacao_acao,
       TRY_CAST(NULLIF(regexp_extract(replace(partAcum, ',', '.'),
                '^\s*([+-]?([0-9]{1,15}(\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') AS DECIMAL(18,3)) AS percentual_participacao_acumulada
FROM portfolio_raw
