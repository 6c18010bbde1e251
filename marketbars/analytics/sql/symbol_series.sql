WITH points (market, symbol, metric, date, value) AS (
    SELECT market, symbol, metric, date, value
    FROM {{moving_averages}} UNPIVOT (value FOR metric IN (close, ma_20, ma_50))
    UNION ALL
    SELECT market, symbol, 'change_pct', date, 100 * daily_return FROM {{daily_returns}}
    UNION ALL
    SELECT market, symbol, 'volatility_20d_annualized', date, volatility_20d_annualized
    FROM {{volatility}}
)
SELECT market, symbol, metric, date,
       (row_number() OVER (PARTITION BY market, symbol, metric ORDER BY date))::INT AS point_no,
       value
FROM points
SEMI JOIN {{watch_list}} AS watched
    ON points.symbol = watched.symbol AND source = if(market = 'VN', 'vnstock', 'yfinance')
WHERE value IS NOT NULL
