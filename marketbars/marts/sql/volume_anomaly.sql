SELECT market, symbol, date, volume,
       avg(volume) OVER (series ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS avg_volume_20d_prior,
       volume > 2 * avg_volume_20d_prior AS is_volume_anomaly
FROM {{union_markets}}
WINDOW series AS (PARTITION BY symbol ORDER BY date, market)
QUALIFY row_number() OVER series > 20
