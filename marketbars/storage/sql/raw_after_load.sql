-- The raw table after the rows of a relation loaded_rows have replaced their sources' days.
SELECT source, symbol, date, open, high, low, close, volume FROM loaded_rows
UNION ALL
SELECT source, symbol, date, open, high, low, close, volume
FROM raw_ohlcv ANTI JOIN loaded_rows USING (source, date)
