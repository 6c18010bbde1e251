WITH cut_offs AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(loaded_at)), max(loaded_at), INTERVAL 1 MONTH
    ))) AS as_of
    FROM raw_ohlcv
),
known AS (
    SELECT as_of, market, symbol, date, min(close) AS close,
           row_number() OVER (PARTITION BY as_of, market, symbol ORDER BY date DESC) AS age
    FROM cut_offs JOIN {{market_rows}} ON loaded_at::DATE <= as_of
    GROUP BY as_of, market, symbol, date
)
SELECT as_of, market, symbol, count(*) AS known_bars, max(date) AS last_date,
       max(known.close) FILTER (age = 1) AS close,
       CASE WHEN known_bars >= 20 THEN avg(known.close) FILTER (age <= 20) END AS mean_close_20
FROM known
GROUP BY as_of, market, symbol
