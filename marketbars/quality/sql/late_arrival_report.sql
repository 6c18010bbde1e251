SELECT source, date_trunc('month', date)::DATE AS month, count(*) AS bars,
       count(*) FILTER (lag_days > 0) AS late_bars,
       count(*) FILTER (lag_days > 10) AS over_10_days,
       count(*) FILTER (lag_days > 30) AS over_30_days,
       count(*) FILTER (lag_days > 60) AS over_60_days,
       avg(lag_days) AS mean_lag_days, max(lag_days)::INT AS max_lag_days
FROM (
    SELECT source, date, min(loaded_at)::DATE - date AS lag_days
    FROM raw_ohlcv
    GROUP BY source, symbol, date
)
GROUP BY ALL
