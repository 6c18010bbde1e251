WITH landed AS MATERIALIZED {{watched_records}},
run_days AS (SELECT DISTINCT date FROM landed WHERE isodow(date) <= 5),
ready AS (
    FROM {{daily_gates}} ANTI JOIN market_holidays USING (source, date)
    QUALIFY bool_and(gate <> 'outage') OVER (PARTITION BY date)
)
SELECT source, symbol, date, open, high, low, close, volume
FROM landed SEMI JOIN ready USING (source, date)
