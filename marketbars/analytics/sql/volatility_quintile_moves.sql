WITH monthly AS (
    SELECT market, symbol, date_trunc('month', date) AS month,
           round(last(volatility_20d ORDER BY date), 9) AS value
    FROM {{volatility}}
    WHERE isfinite(volatility_20d)
    GROUP BY ALL
),
ranked AS (
    SELECT *, (1 + 5 * (row_number() OVER (peers ORDER BY value, symbol) - 1)
                   // count(*) OVER peers)::INT AS quintile
    FROM monthly
    WINDOW peers AS (PARTITION BY market, month)
)
SELECT market, earlier.quintile AS from_quintile, later.quintile AS to_quintile, count(*) AS moves,
       moves / sum(moves) OVER (PARTITION BY market, earlier.quintile) AS share
FROM ranked AS earlier JOIN ranked AS later USING (market, symbol)
WHERE later.month = earlier.month + INTERVAL 1 MONTH
GROUP BY market, earlier.quintile, later.quintile
