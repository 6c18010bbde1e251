SELECT market, symbol, date, close,
       lag(close) OVER series AS prev_close,
       (close - prev_close) / nullif(prev_close, 0) AS daily_return
FROM {{union_markets}}
WINDOW series AS (PARTITION BY symbol ORDER BY date, market)
QUALIFY row_number() OVER series > 1
