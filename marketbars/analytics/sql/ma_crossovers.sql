WITH crossings AS (
    SELECT market, symbol, date, if(ma_20 > ma_50, 'up', 'down') AS direction, close, ma_20, ma_50
    FROM {{moving_averages}}
    WHERE isfinite(ma_20) AND isfinite(ma_50) AND abs(ma_20 - ma_50) > 1e-9 * abs(ma_50)
    QUALIFY direction <> lag(direction) OVER (PARTITION BY market, symbol ORDER BY date)
)
SELECT *, (date - lag(date) OVER (PARTITION BY market, symbol ORDER BY date))::INT
           AS days_since_previous
FROM crossings
