-- Theoretical quantity text with '.' removed, as a whole number of at most 18 digits.
SELECT index_code, ano, mes, dia, cod, theoricalQty,
       TRY_CAST(NULLIF(regexp_extract(replace(theoricalQty, '.', ''), '^\s*([+-]?[0-9]{1,18})\s*$', 1), '')
                AS DECIMAL(18,0)) AS quantidade_teorica
FROM portfolio_raw
