SELECT path_source, date_trunc('month', path_date)::DATE AS month,
       count(DISTINCT (path_symbol, path_date)) AS objects,
       count(DISTINCT path_symbol) AS symbols,
       count(*) AS row_count,
       coalesce(sum(volume), 0)::BIGINT AS total_volume,
       max(written_at) AS last_written_at
FROM landed_bars
GROUP BY ALL
