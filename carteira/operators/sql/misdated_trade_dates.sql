-- Snapshot-date / stamped-date pairs that disagree.
WITH t AS (
  SELECT *, TRY(make_date(CAST(ano AS INTEGER), CAST(mes AS INTEGER), CAST(dia AS INTEGER))) AS snapshot_date
  FROM portfolio_refined)
SELECT snapshot_date, data_pregao, count(*) AS n_rows, count(DISTINCT index_code) AS n_indexes,
       CAST(data_pregao - snapshot_date AS INTEGER) AS lag_days
FROM t WHERE snapshot_date <> data_pregao GROUP BY snapshot_date, data_pregao
