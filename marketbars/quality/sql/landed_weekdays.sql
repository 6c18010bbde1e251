WITH raw_ohlcv AS (SELECT path_date AS date FROM landed_bars)
SELECT date FROM {{raw_weekdays}}
