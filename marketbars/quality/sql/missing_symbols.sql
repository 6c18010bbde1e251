WITH held AS (
    SELECT DISTINCT path_source AS source, path_symbol AS symbol, path_date AS date FROM landed_bars
)
SELECT source, symbol, date, count(held.symbol) OVER (PARTITION BY source, date) = 0 AS batch_empty
FROM {{watch_list}}
CROSS JOIN {{landed_weekdays}}
LEFT JOIN held USING (source, symbol, date)
QUALIFY held.symbol IS NULL
