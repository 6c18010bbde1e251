SELECT source, symbol, max(date) AS newest_date, first(close ORDER BY date DESC, close) AS close,
       max(loaded_at) AS last_loaded_at,
       (24 * (max(newest_date) OVER () - newest_date) + 16)::DOUBLE AS age_hours,
       CASE WHEN age_hours > 54 THEN 'error' WHEN age_hours > 30 THEN 'warn' ELSE 'pass' END
           AS status
FROM raw_ohlcv
GROUP BY source, symbol
