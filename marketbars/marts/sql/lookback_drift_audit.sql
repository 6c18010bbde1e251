WITH rebuilt (mart, market, symbol, date, value) AS (
    SELECT 'daily_returns', market, symbol, date, daily_return FROM {{daily_returns}}
    UNION ALL
    SELECT 'moving_averages', market, symbol, date, ma_50 FROM {{moving_averages}}
    UNION ALL
    SELECT 'volatility', market, symbol, date, volatility_20d FROM {{volatility}}
    UNION ALL
    SELECT 'volume_anomaly', market, symbol, date, avg_volume_20d_prior FROM {{volume_anomaly}}
),
refreshed (mart, market, symbol, date, kept) AS (
    SELECT 'daily_returns', market, symbol, date, daily_return FROM {{incremental_daily_returns}}
    UNION ALL
    SELECT 'moving_averages', market, symbol, date, ma_50 FROM {{incremental_moving_averages}}
    UNION ALL
    SELECT 'volatility', market, symbol, date, volatility_20d FROM {{incremental_volatility}}
    UNION ALL
    SELECT 'volume_anomaly', market, symbol, date, avg_volume_20d_prior
    FROM {{incremental_volume_anomaly}}
)
SELECT mart, market, symbol,
       count(*) FILTER (refreshed.date IS NULL) AS missing_rows,
       count(refreshed.date) AS stale_rows,
       min(date) AS first_bad_date
FROM rebuilt LEFT JOIN refreshed USING (mart, market, symbol, date)
WHERE refreshed.date IS NULL
   OR isfinite(value) IS DISTINCT FROM isfinite(kept)
   OR isfinite(value) AND abs(kept - value) > 1e-9 * greatest(1, abs(value))
GROUP BY ALL
