WITH return_rows AS {{daily_returns}}
FROM {{volatility_of_returns}}
