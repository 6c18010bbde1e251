WITH bars AS (
    SELECT *, max(close) OVER (PARTITION BY market, symbol ORDER BY date) AS peak
    FROM {{priced_bars}}
),
worst AS (
    SELECT market, symbol, 1 - close / peak AS depth, date AS trough, peak AS lost_peak
    FROM bars
    QUALIFY row_number() OVER (PARTITION BY market, symbol ORDER BY depth DESC, date) = 1
)
SELECT market, symbol, depth AS max_drawdown,
       min(date) FILTER (depth > 0 AND close = lost_peak) AS peak_date,
       min(trough) FILTER (depth > 0) AS trough_date,
       min(date) FILTER (depth > 0 AND date > trough AND close >= lost_peak) AS recovery_date
FROM bars JOIN worst USING (market, symbol)
GROUP BY ALL
