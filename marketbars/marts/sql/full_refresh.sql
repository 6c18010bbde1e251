SELECT market, symbol, date, bars.close, bars.volume, prev_close, daily_return, ma_20, ma_50,
       volatility_20d, volatility_20d_annualized, avg_volume_20d_prior, is_volume_anomaly
FROM {{union_markets}} AS bars
LEFT JOIN {{daily_returns}} USING (market, symbol, date)
LEFT JOIN {{moving_averages}} USING (market, symbol, date)
LEFT JOIN {{volatility}} USING (market, symbol, date)
LEFT JOIN {{volume_anomaly}} USING (market, symbol, date)
