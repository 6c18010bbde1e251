-- The raw rows of the two vendors, tagged with their market.
SELECT if(source = 'vnstock', 'VN', 'INTL') AS market, * EXCLUDE (source)
FROM raw_ohlcv
WHERE source IN ('vnstock', 'yfinance')
