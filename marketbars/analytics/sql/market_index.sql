SELECT market, date, count(*) AS members, geomean(close / prev_close) AS day_factor,
       100 * product(day_factor) OVER (PARTITION BY market ORDER BY date) AS index_level
FROM {{listing_returns}}
GROUP BY market, date
