SELECT market, symbol, date, close,
       list_reduce(closes, lambda mean, value: mean + 2 / 21 * (value - mean)) AS ema_20,
       list_reduce(closes, lambda mean, value: mean + 2 / 51 * (value - mean)) AS ema_50,
       sqrt(252 * list_reduce(squares, lambda mean, value: 0.94 * mean + 0.06 * value))
           AS ewma_volatility
FROM (
    SELECT *, list(close) OVER so_far AS closes,
           list(daily_return * daily_return) FILTER (prev_close IS NOT NULL) OVER so_far AS squares
    FROM {{priced_bars}}
    WINDOW so_far AS (PARTITION BY market, symbol ORDER BY date)
)
