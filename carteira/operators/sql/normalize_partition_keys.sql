-- Raw rows with month and day padded (or cut) to two characters.
SELECT segment, cod, asset, type, part, partAcum, theoricalQty, index_code, ano,
       lpad(mes, 2, '0') AS mes, lpad(dia, 2, '0') AS dia, landed_at
FROM portfolio_raw
