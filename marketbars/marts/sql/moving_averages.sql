SELECT market, symbol, date, close,
       avg(close) OVER (series ROWS 19 PRECEDING) AS ma_20,
       avg(close) OVER (series ROWS 49 PRECEDING) AS ma_50
FROM {{union_markets}}
WINDOW series AS (PARTITION BY symbol ORDER BY date, market)
QUALIFY row_number() OVER series > 50
