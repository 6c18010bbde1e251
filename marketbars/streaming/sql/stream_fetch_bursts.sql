WITH paused AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY source, symbol ORDER BY fetched_at)
                  + INTERVAL 30 MINUTE AS starts
    FROM {{checked_rows}}
    WHERE symbol IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY source, symbol ORDER BY fetched_at)
               AS burst
    FROM paused
)
SELECT source, symbol, min(fetched_at) AS first_at, max(fetched_at) AS last_at,
       count(DISTINCT fetch_id) AS fetches, count(*) AS row_count
FROM numbered
GROUP BY source, symbol, burst
HAVING fetches >= 2
