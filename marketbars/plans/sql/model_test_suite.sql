WITH relations AS (
    SELECT 'stg_ohlcv_' || lower(market) AS relation, symbol, date, close FROM {{union_markets}}
    UNION ALL BY NAME
    SELECT 'fct_daily_returns' AS relation, symbol, date FROM {{daily_returns}}
    UNION ALL BY NAME
    SELECT 'fct_moving_averages' AS relation, symbol, date FROM {{moving_averages}}
    UNION ALL BY NAME
    SELECT 'fct_volatility' AS relation, symbol, date FROM {{volatility}}
    UNION ALL BY NAME
    SELECT 'fct_volume_anomaly' AS relation, symbol, date, is_volume_anomaly FROM {{volume_anomaly}}
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY relation, symbol, date) AS copy_no FROM relations
),
names (relation) AS (
    VALUES ('stg_ohlcv_vn'), ('stg_ohlcv_intl'), ('fct_daily_returns'), ('fct_moving_averages'),
           ('fct_volatility'), ('fct_volume_anomaly')
),
tests (applies_to, test_name, column_name) AS (
    VALUES ('%', 'not_null', 'symbol'), ('%', 'not_null', 'date'), ('%', 'unique', 'symbol,date'),
           ('stg%', 'not_null', 'close'), ('stg%', 'accepted_range', 'close'),
           ('%anomaly', 'not_null', 'is_volume_anomaly')
)
SELECT relation, test_name, column_name,
       count(copy_no) FILTER (
           CASE WHEN test_name = 'unique' THEN copy_no = 2
                WHEN test_name = 'accepted_range' THEN close <= 0
                WHEN column_name = 'symbol' THEN symbol IS NULL
                WHEN column_name = 'date' THEN date IS NULL
                WHEN column_name = 'close' THEN close IS NULL
                ELSE is_volume_anomaly IS NULL END
       ) AS failures,
       failures = 0 AS passed
FROM names JOIN tests ON relation LIKE applies_to LEFT JOIN numbered USING (relation)
GROUP BY relation, test_name, column_name
