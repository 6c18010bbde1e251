WITH date_range (first_day, last_day) AS (VALUES (DATE '2024-10-01', DATE '2024-10-15')),
new_raw AS MATERIALIZED {{raw_after_backfill}},
both_builds AS (
    SELECT *, [close, volume, daily_return, ma_20, ma_50, volatility_20d, avg_volume_20d_prior]
               AS compared
    FROM (
        SELECT false AS repaired, * FROM {{full_refresh}}
        UNION ALL
        SELECT true, * FROM (WITH raw_ohlcv AS (FROM new_raw) FROM {{full_refresh}})
    )
)
SELECT market, symbol, date,
       CASE WHEN old.date IS NULL THEN 'added' WHEN new.date IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       new.close, new.volume, new.daily_return, new.ma_20, new.ma_50, new.volatility_20d,
       new.avg_volume_20d_prior
FROM (FROM both_builds WHERE NOT repaired) AS old
FULL JOIN (FROM both_builds WHERE repaired) AS new USING (market, symbol, date)
WHERE change <> 'changed' OR list_bool_or(list_transform(
    list_zip(old.compared, new.compared),
    lambda pair: isfinite(pair[1]) IS DISTINCT FROM isfinite(pair[2])
        OR isfinite(pair[1]) AND abs(pair[2] - pair[1]) > 1e-9 * greatest(1, abs(pair[1]))
))
