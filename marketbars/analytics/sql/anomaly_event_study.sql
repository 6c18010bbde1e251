WITH bars AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY market, symbol ORDER BY date) AS place
    FROM {{full_refresh}}
),
nearby AS (
    SELECT market, symbol, range::INT AS bar_offset, place + range AS place
    FROM bars, range(-5, 6)
    WHERE is_volume_anomaly
)
SELECT market, bar_offset, count(*) AS events, avg(daily_return) AS mean_return,
       median(abs(daily_return)) AS median_abs_return, avg((daily_return > 0)::INT) AS share_up
FROM nearby JOIN bars USING (market, symbol, place)
WHERE isfinite(daily_return)
GROUP BY ALL
