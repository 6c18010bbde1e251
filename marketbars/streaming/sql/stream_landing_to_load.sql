SELECT path_source, path_symbol, path_date, written_at, min(loads.loaded_at) AS loaded_at,
       (epoch_us(min(loads.loaded_at)) - epoch_us(written_at)) / 1e6 AS wait_seconds,
       wait_seconds IS NULL AS overdue
FROM landed_bars
LEFT JOIN raw_ohlcv AS loads
    ON loads.source = path_source AND loads.symbol = path_symbol AND loads.date = path_date
   AND loads.loaded_at BETWEEN written_at AND written_at + INTERVAL 24 HOUR
GROUP BY path_source, path_symbol, path_date, written_at
