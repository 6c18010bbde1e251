SELECT source,
       time_bucket(INTERVAL 15 MINUTE, fetched_at) - range * INTERVAL 15 MINUTE AS window_start,
       count(*) AS row_count, count(*) FILTER (errors <> '') AS bad_rows,
       bad_rows / row_count AS bad_share, count(*) FILTER (date < fetched_at::DATE) AS late_rows
FROM {{checked_rows}}, range(4)
GROUP BY source, window_start
