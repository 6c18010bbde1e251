WITH rolled AS (
    SELECT market, symbol, period, date_trunc(period, date)::DATE AS period_start,
           first(open ORDER BY date) AS open, max(high) AS high, min(low) AS low,
           last(close ORDER BY date) AS close, sum(volume)::BIGINT AS volume, count(*) AS bars
    FROM {{priced_bars}}, (VALUES ('week'), ('month')) AS periods (period)
    GROUP BY ALL
)
SELECT *, (close - lag(close) OVER in_order) / lag(close) OVER in_order AS period_return
FROM rolled
WINDOW in_order AS (PARTITION BY market, symbol, period ORDER BY period_start)
