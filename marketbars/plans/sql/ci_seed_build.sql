WITH raw_ohlcv AS MATERIALIZED {{load_seed_csv}},
keys (relation, symbol, date) AS (
    SELECT 'raw_ohlcv', symbol, date FROM raw_ohlcv
    UNION ALL SELECT 'stg_ohlcv_' || lower(market), symbol, date FROM {{union_markets}}
    UNION ALL SELECT 'int_ohlcv_unioned', symbol, date FROM {{union_markets}}
    UNION ALL SELECT 'fct_daily_returns', symbol, date FROM {{daily_returns}}
    UNION ALL SELECT 'fct_moving_averages', symbol, date FROM {{moving_averages}}
    UNION ALL SELECT 'fct_volatility', symbol, date FROM {{volatility}}
    UNION ALL SELECT 'fct_volume_anomaly', symbol, date FROM {{volume_anomaly}}
),
published (relation, kind) AS (
    VALUES ('raw_ohlcv', 'table'), ('stg_ohlcv_vn', 'view'), ('stg_ohlcv_intl', 'view'),
           ('int_ohlcv_unioned', 'view'), ('fct_daily_returns', 'table'),
           ('fct_moving_averages', 'table'), ('fct_volatility', 'table'),
           ('fct_volume_anomaly', 'table')
),
failed AS (
    SELECT relation, count(*) AS tests FROM {{model_test_suite}} WHERE NOT passed GROUP BY ALL
)
SELECT relation, kind, count(symbol) AS row_count, count(DISTINCT symbol) AS symbols,
       min(date) AS first_date, max(date) AS last_date, coalesce(max(tests), 0) AS failed_tests
FROM published LEFT JOIN keys USING (relation) LEFT JOIN failed USING (relation)
GROUP BY ALL
