SELECT market, symbol, min(date) AS start_date, max(date) AS end_date, count(*) AS bars,
       sum(volume)::BIGINT AS total_volume, max(volume) AS peak_volume,
       first(date ORDER BY volume DESC, date) AS peak_date,
       first(avg_volume_20d_prior ORDER BY date) AS baseline_volume
FROM (
    SELECT *, row_number() OVER (PARTITION BY market, symbol ORDER BY date)
              - row_number() OVER (PARTITION BY market, symbol, is_volume_anomaly ORDER BY date)
              AS island
    FROM {{volume_anomaly}}
)
WHERE is_volume_anomaly
GROUP BY market, symbol, island
