WITH batches AS (
    SELECT source AS path_source, date AS path_date, count(*) AS expected
    FROM {{watch_list}}, {{landed_weekdays}}
    GROUP BY ALL
),
counted AS (
    SELECT path_source, path_date, expected,
           ['source', 'symbol', 'date', 'open', 'high', 'low', 'close', 'volume'] AS contract,
           list_distinct(flatten(list(file_columns))) AS united,
           expected - count(DISTINCT path_symbol) AS coverage,
           if(count(path_symbol) = 0, 0,
              len(united) + 8 - 2 * len(list_intersect(united, contract))) AS column_set,
           count(path_symbol) - count(source) AS source_not_null,
           count(path_symbol) - count(symbol) AS symbol_not_null,
           count(path_symbol) - count(date) AS date_not_null,
           count(*) FILTER (open <= 0) AS open_range,
           count(*) FILTER (high <= 0) AS high_range,
           count(*) FILTER (low <= 0) AS low_range,
           count(*) FILTER (close <= 0) AS close_range,
           count(*) FILTER (volume < 0) AS volume_range
    FROM batches LEFT JOIN {{watched_landed_rows}} USING (path_source, path_date)
    GROUP BY path_source, path_date, expected
)
SELECT path_source AS source, path_date AS date, check_name, failures,
       if(check_name = 'coverage', 2 * failures <= expected, failures = 0) AS passed,
       bool_and(passed) OVER (PARTITION BY path_source, path_date) AS batch_passed
FROM counted UNPIVOT (failures FOR check_name IN (
    coverage, column_set, source_not_null, symbol_not_null, date_not_null,
    open_range, high_range, low_range, close_range, volume_range
))
