WITH adjusted AS MATERIALIZED (
    SELECT if(market = 'VN', 'vnstock', 'yfinance') AS source, symbol, date, open, high, low,
           adj_close AS close, volume
    FROM {{adjust_for_corporate_actions}}
)
SELECT * REPLACE (volume - 2 * avg_volume_20d_prior > 1e-12 * abs(volume) AS is_volume_anomaly)
FROM (WITH raw_ohlcv AS (FROM adjusted) FROM {{full_refresh}})
