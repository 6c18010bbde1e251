SELECT source, symbol, date, count(*) AS copies,
       count(DISTINCT (open, high, low, close, volume)) AS versions,
       min(close) AS min_close, max(close) AS max_close,
       first(close ORDER BY loaded_at DESC, close) AS newest_close,
       newest_close <> min_close AS lowest_is_outdated
FROM raw_ohlcv
GROUP BY source, symbol, date
HAVING copies > 1
