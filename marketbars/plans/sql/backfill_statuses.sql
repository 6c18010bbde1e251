-- What a backfill does with each session, for a one-row relation date_range (first_day, last_day).
WITH kept AS MATERIALIZED {{backfilled_rows}},
watched AS {{watch_list}},
sessions AS (
    SELECT source, date, ((date - first_day) // 30 + 1)::INT AS chunk_no
    FROM (
        SELECT first_day, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS date
        FROM date_range
    )
    CROSS JOIN (VALUES ('vnstock'), ('yfinance')) AS known (source)
    ANTI JOIN market_holidays USING (source, date)
    WHERE isodow(date) <= 5
),
judged AS (
    SELECT *, CASE
        WHEN NOT EXISTS (FROM kept WHERE source = s.source AND chunk_no = s.chunk_no) THEN 'skipped'
        WHEN 2 * (SELECT count(DISTINCT symbol) FROM kept WHERE source = s.source AND date = s.date)
             < (SELECT count(*) FROM watched WHERE source = s.source) THEN 'failed'
        ELSE 'loaded' END AS verdict
    FROM sessions AS s
)
SELECT source, date, chunk_no,
       if(bool_or(verdict = 'failed') OVER earlier, 'not_reached', verdict) AS status
FROM judged
WINDOW earlier AS (
    ORDER BY chunk_no, source, date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
