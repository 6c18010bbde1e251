-- The rows that a backfill lands, for a one-row relation date_range (first_day, last_day).
WITH newest AS (
    SELECT *, (date - first_day) // 30 + 1 AS chunk_no
    FROM {{checked_rows}}
    JOIN date_range ON date BETWEEN first_day AND last_day
    SEMI JOIN {{watch_list}} USING (source, symbol)
    QUALIFY rank() OVER (
        PARTITION BY source, symbol, date ORDER BY fetched_at DESC, fetch_id DESC
    ) = 1
)
FROM newest QUALIFY max(errors) OVER (PARTITION BY source, symbol, chunk_no) = ''
