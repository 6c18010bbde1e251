WITH observations AS (
    SELECT *, (open, high, low, close, volume) AS bar
    FROM {{accepted_records}}
    QUALIFY row_number() OVER (
        PARTITION BY source, symbol, date, fetched_at, fetch_id
        ORDER BY close, open, high, low, volume
    ) = 1
),
marked AS (
    SELECT *, bar IS DISTINCT FROM lag(bar) OVER in_order AS starts
    FROM observations
    WINDOW in_order AS (PARTITION BY source, symbol, date ORDER BY fetched_at, fetch_id)
),
numbered AS (
    SELECT *, (count(*) FILTER (starts) OVER so_far)::INT AS version_no
    FROM marked
    WINDOW so_far AS (PARTITION BY source, symbol, date ORDER BY fetched_at, fetch_id)
)
SELECT source, symbol, date, version_no, open, high, low, close, volume,
       min(fetched_at) AS valid_from,
       lead(valid_from) OVER (PARTITION BY source, symbol, date ORDER BY version_no) AS valid_to,
       count(*) AS observations
FROM numbered
GROUP BY source, symbol, date, version_no, open, high, low, close, volume
