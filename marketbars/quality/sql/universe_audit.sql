WITH listed AS (SELECT source, symbol, count(*) AS listings FROM {{universe_entries}} GROUP BY ALL),
loaded AS (
    SELECT source, symbol, count(DISTINCT date) AS days,
           min(date) AS first_date, max(date) AS last_date
    FROM raw_ohlcv
    GROUP BY ALL
)
SELECT source, symbol, coalesce(listings, 0) AS entries, coalesce(days, 0) AS raw_days,
       first_date, last_date,
       CASE WHEN raw_days = 0 THEN 'never_loaded' WHEN entries = 0 THEN 'unwatched'
            ELSE 'ok' END AS status,
       count(*) OVER (PARTITION BY symbol) > 1 AS shared_ticker
FROM listed FULL JOIN loaded USING (source, symbol)
