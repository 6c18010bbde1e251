SELECT market, date, if(daily_return > 0, 'gainer', 'loser') AS side,
       (row_number() OVER (
           PARTITION BY market, date, side ORDER BY abs(daily_return) DESC, symbol
       ))::INT AS place,
       symbol, close, daily_return, is_volume_anomaly
FROM {{full_refresh}}
WHERE isfinite(daily_return) AND daily_return <> 0
QUALIFY place <= 10
