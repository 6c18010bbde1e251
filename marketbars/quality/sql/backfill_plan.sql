SELECT source, symbol, chunk_no, chunk_start, chunk_end,
       count(*) AS sessions, count(*) - count(held.date) AS missing_sessions
FROM {{watch_list}}
JOIN {{trading_calendar}} USING (source)
LEFT JOIN (SELECT DISTINCT source, symbol, date FROM raw_ohlcv) AS held USING (source, symbol, date)
GROUP BY ALL
HAVING missing_sessions > 0
