SELECT market, date, count(*) AS bars, sum(volume)::BIGINT AS total_volume,
       count(*) FILTER (isfinite(daily_return) AND daily_return > 0) AS advancers,
       count(*) FILTER (isfinite(daily_return) AND daily_return < 0) AS decliners,
       count(*) FILTER (daily_return = 0) AS unchanged,
       count(*) FILTER (isfinite(ma_50) AND close - ma_50 > 1e-9 * abs(ma_50)) AS above_ma_50,
       count(*) FILTER (is_volume_anomaly) AS volume_anomalies,
       median(daily_return) FILTER (isfinite(daily_return)) AS median_return,
       median(volatility_20d_annualized) FILTER (isfinite(volatility_20d_annualized))
           AS median_volatility
FROM {{full_refresh}}
GROUP BY ALL
