WITH counted AS (
    SELECT source, date, count(*) AS expected, count(held.symbol) AS found
    FROM {{watch_list}}
    CROSS JOIN {{raw_weekdays}}
    LEFT JOIN (SELECT DISTINCT source, symbol, date FROM raw_ohlcv) AS held
        USING (source, symbol, date)
    GROUP BY ALL
)
SELECT *, 1 - found / expected AS missing_ratio,
       CASE WHEN 2 * found < expected THEN 'outage' WHEN found < expected THEN 'warn'
            ELSE 'pass' END AS status,
       EXISTS (FROM market_holidays WHERE source = counted.source AND date = counted.date)
           AS is_holiday
FROM counted
