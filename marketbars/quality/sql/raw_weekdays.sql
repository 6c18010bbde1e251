-- Every weekday from the first to the last raw date.
SELECT day::DATE AS date, first_day, last_day
FROM (SELECT min(date) AS first_day, max(date) AS last_day FROM raw_ohlcv),
     unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS days (day)
WHERE isodow(day) <= 5
