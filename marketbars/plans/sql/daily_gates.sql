-- Each vendor's coverage on the dates of a relation run_days, defined by the including statement.
WITH vendors AS (
    SELECT source, count(symbol) AS expected
    FROM (VALUES ('vnstock'), ('yfinance')) AS known (source)
    LEFT JOIN {{watch_list}} USING (source)
    GROUP BY ALL
)
SELECT date, source, expected, count(DISTINCT symbol) AS found,
       CASE WHEN found = 0 OR 2 * found < expected THEN 'outage' WHEN found = expected THEN 'pass'
            ELSE 'warn' END AS gate
FROM vendors CROSS JOIN run_days LEFT JOIN {{watched_records}} USING (source, date)
GROUP BY date, source, expected
