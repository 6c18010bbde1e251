WITH run_days AS (SELECT DATE '2024-12-02' + range::INT AS date FROM range(5)),
runs AS (
    SELECT *, if(source = 'vnstock', 'VN', 'INTL') AS market,
           bool_and(gate <> 'outage') OVER (PARTITION BY date) AS loaded
    FROM {{daily_gates}}
),
loaded_rows AS (FROM {{watched_records}} SEMI JOIN (FROM runs WHERE loaded) USING (date)),
new_raw AS MATERIALIZED {{raw_after_load}},
raw_counts AS (SELECT source, date, count(*) AS held FROM new_raw GROUP BY ALL),
bars AS (WITH raw_ohlcv AS (FROM new_raw) FROM {{full_refresh}})
SELECT date AS run_date, source, expected, found, gate, loaded, coalesce(held, 0) AS raw_rows,
       count(prev_close) AS return_rows, count(ma_50) AS moving_average_rows,
       count(*) FILTER (is_volume_anomaly) AS anomalies
FROM runs LEFT JOIN raw_counts USING (source, date) LEFT JOIN bars USING (market, date)
GROUP BY ALL
