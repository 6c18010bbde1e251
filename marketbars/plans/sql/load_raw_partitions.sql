WITH old AS (SELECT source, date, count(*) AS held FROM raw_ohlcv GROUP BY ALL)
SELECT source, date, status, coalesce(held, 0) AS rows_before, count(symbol) AS rows_after,
       coalesce(sum(volume), 0)::BIGINT AS total_volume
FROM {{batch_statuses}}
LEFT JOIN old USING (source, date)
LEFT JOIN {{raw_after_landing_load}} USING (source, date)
GROUP BY ALL
