WITH checks AS (
    SELECT unnest(generate_series(
        min(loaded_at)::DATE + INTERVAL 6 HOUR, max(loaded_at)::DATE + INTERVAL 18 HOUR,
        INTERVAL 12 HOUR
    )) AS as_of
    FROM raw_ohlcv
),
loads AS (SELECT loaded_at, max(date) AS date FROM raw_ohlcv GROUP BY ALL)
SELECT as_of, max(date) AS newest_date,
       (epoch(as_of) - epoch(newest_date)) / 3600 AS age_hours,
       CASE WHEN age_hours <= 30 THEN 'pass' WHEN age_hours <= 54 THEN 'warn' ELSE 'error' END
           AS status
FROM checks LEFT JOIN loads ON loaded_at <= as_of
GROUP BY as_of
