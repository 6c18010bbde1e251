WITH landed AS (
    SELECT path_source AS source, path_symbol AS symbol, path_date AS date,
           list_sort(list((open, high, low, close, volume))) AS landed_values
    FROM landed_bars
    GROUP BY path_source, path_symbol, path_date
),
loaded AS (
    SELECT source, symbol, date, list_sort(list((open, high, low, close, volume))) AS raw_values
    FROM raw_ohlcv
    WHERE date BETWEEN (SELECT min(date) FROM landed) AND (SELECT max(date) FROM landed)
    GROUP BY ALL
)
SELECT source, symbol, date,
       CASE WHEN raw_values IS NULL THEN 'not_loaded' WHEN landed_values IS NULL THEN 'not_landed'
            ELSE 'different' END AS status,
       coalesce(len(landed_values), 0) AS landed_rows, coalesce(len(raw_values), 0) AS raw_rows
FROM landed FULL JOIN loaded USING (source, symbol, date)
WHERE landed_values IS DISTINCT FROM raw_values
