WITH arrivals AS (
    SELECT path_source AS source, path_date AS date, min(written_at) AS arrived_at
    FROM {{watched_landed_rows}}
    GROUP BY path_source, path_symbol, path_date
)
SELECT source, date, expected, count(*) AS found,
       list(arrived_at ORDER BY arrived_at)[(expected + 1) // 2] AS ready_at,
       max(arrived_at) AS last_arrival_at
FROM arrivals
JOIN (SELECT source, count(*) AS expected FROM {{watch_list}} GROUP BY ALL) USING (source)
GROUP BY source, date, expected
