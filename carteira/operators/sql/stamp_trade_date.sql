-- Raw rows plus the calendar date of their year/month/day keys.
SELECT *,
       CASE WHEN regexp_matches(ano, '^[0-9]{4}$') AND regexp_matches(mes, '^[0-9]{1,2}$')
                 AND regexp_matches(dia, '^[0-9]{1,2}$')
            THEN TRY(make_date(CAST(ano AS INTEGER), CAST(mes AS INTEGER), CAST(dia AS INTEGER))) END AS data_pregao
FROM portfolio_raw
