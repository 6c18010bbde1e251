SELECT market, symbol, date, close, daily_return, ma_20, ma_50, volatility_20d_annualized,
       is_volume_anomaly,
       max(close) OVER past_year AS high_52w, min(close) OVER past_year AS low_52w,
       (max(date) OVER (PARTITION BY market) - date)::INT AS days_behind
FROM {{full_refresh}}
WINDOW past_year AS (PARTITION BY market, symbol ORDER BY date RANGE INTERVAL 363 DAY PRECEDING)
QUALIFY date = max(date) OVER (PARTITION BY market, symbol)
