WITH date_range (first_day, last_day) AS (VALUES (DATE '2024-09-02', DATE '2024-11-29'))
SELECT source, date, chunk_no, status, count(symbol) AS row_count,
       coalesce(sum(volume), 0)::BIGINT AS total_volume
FROM {{backfill_statuses}} LEFT JOIN {{raw_after_backfill}} USING (source, date)
GROUP BY ALL
