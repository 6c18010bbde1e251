SELECT source, period, count(*) AS row_count, count(DISTINCT symbol) AS symbols,
       count(DISTINCT loaded_at) AS loads, max(loaded_at) AS last_loaded_at
FROM (
    SELECT *, unnest([strftime(date, '%Y-%m-%d'), strftime(date, '%Y-%m'), 'all']) AS period
    FROM raw_ohlcv
)
GROUP BY ALL
