-- What a load does with each weekday batch of the landing zone.
WITH batch_rows AS (
    SELECT path_source AS source, path_date AS date, count(faults) AS faults
    FROM {{watched_landed_rows}}
    LEFT JOIN {{enforce_load_schema}} USING (path_source, path_symbol, path_date)
    GROUP BY path_source, path_date
)
SELECT DISTINCT source, date,
       CASE WHEN faults IS NULL THEN 'empty' WHEN NOT batch_passed THEN 'gate_failed'
            WHEN faults > 0 THEN 'schema_failed' ELSE 'loaded' END AS status
FROM {{validate_raw_batch}} LEFT JOIN batch_rows USING (source, date)
