WITH date_range (first_day, last_day) AS (VALUES (DATE '2024-09-02', DATE '2024-11-08'))
FROM {{raw_after_backfill}}
