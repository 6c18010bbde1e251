SELECT market, symbol, date, volume, avg_volume_20d_prior,
       volume / nullif(avg_volume_20d_prior, 0) AS volume_ratio,
       row_number() OVER (ORDER BY date DESC, symbol, market) AS list_position
FROM {{volume_anomaly}}
WHERE is_volume_anomaly
