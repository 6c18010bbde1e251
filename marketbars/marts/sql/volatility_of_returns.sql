-- The volatility mart over a relation return_rows, which the including statement defines.
SELECT market, symbol, date,
       CASE WHEN count(daily_return) OVER frame < 2 THEN NULL
            WHEN bool_or(NOT isfinite(daily_return)) OVER frame THEN 'NaN'::DOUBLE
            ELSE stddev_samp(daily_return) FILTER (isfinite(daily_return)) OVER frame
       END AS volatility_20d,
       volatility_20d * sqrt(252) AS volatility_20d_annualized
FROM return_rows
WINDOW frame AS (PARTITION BY symbol ORDER BY date, market ROWS 19 PRECEDING)
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date, market) > 20
