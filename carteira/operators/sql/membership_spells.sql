-- Uninterrupted runs of a ticker's membership over its index's snapshot dates.
WITH d AS (SELECT index_code, data_pregao, row_number() OVER (PARTITION BY index_code ORDER BY data_pregao) AS seq
           FROM (SELECT DISTINCT index_code, data_pregao FROM portfolio_refined)),
m AS (SELECT DISTINCT index_code, data_pregao, codigo_bovespa FROM portfolio_refined WHERE codigo_bovespa IS NOT NULL),
s AS (SELECT m.*, d.seq - row_number() OVER (PARTITION BY m.index_code, m.codigo_bovespa ORDER BY d.seq) AS island
      FROM m JOIN d USING (index_code, data_pregao))
SELECT index_code, codigo_bovespa, min(data_pregao) AS start_date, max(data_pregao) AS end_date, count(*) AS n_snapshots
FROM s GROUP BY index_code, codigo_bovespa, island
