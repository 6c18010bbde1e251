WITH fresh AS (
    SELECT source AS path_source, symbol AS path_symbol, date AS path_date,
           open, high, low, close, volume, fetch_id
    FROM {{newest_records}}
)
FROM fresh
UNION ALL
SELECT path_source, path_symbol, path_date, open, high, low, close, volume, NULL
FROM landed_bars ANTI JOIN fresh USING (path_source, path_symbol, path_date)
