SELECT market, symbol, date, close, prev_close, close / prev_close AS ratio,
       CASE WHEN lead(jump) OVER in_order = -jump THEN 'spike'
            WHEN lag(jump) OVER in_order = -jump THEN 'recovery'
            ELSE 'level_shift' END AS kind
FROM (
    SELECT *, if(greatest(close, prev_close) / least(close, prev_close) >= 1.75,
                 sign(close - prev_close), 0) AS jump
    FROM {{listing_returns}}
)
WINDOW in_order AS (PARTITION BY market, symbol ORDER BY date)
QUALIFY jump <> 0
