WITH steps AS (
    SELECT source, symbol, date AS prev_date,
           lead(date) OVER (PARTITION BY source, symbol ORDER BY date) AS next_date
    FROM (SELECT DISTINCT source, symbol, date FROM raw_ohlcv)
)
SELECT source, symbol, prev_date, next_date, count(*) AS missing_sessions
FROM steps
JOIN {{raw_weekdays}} ON prev_date < date AND date < next_date
ANTI JOIN market_holidays USING (source, date)
GROUP BY ALL
