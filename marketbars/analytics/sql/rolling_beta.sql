WITH returns AS {{listing_returns}},
benchmark_returns AS (
    SELECT date, daily_return AS index_return
    FROM returns
    WHERE market = 'INTL' AND symbol = 'ZQIX0'
)
SELECT market, symbol, date,
       CASE WHEN min(index_return) OVER frame = max(index_return) OVER frame THEN NULL
            WHEN min(daily_return) OVER frame = max(daily_return) OVER frame THEN 0
            ELSE regr_slope(daily_return, index_return) OVER frame END AS beta,
       CASE WHEN min(index_return) OVER frame < max(index_return) OVER frame
             AND min(daily_return) OVER frame < max(daily_return) OVER frame
            THEN corr(daily_return, index_return) OVER frame END AS correlation
FROM returns JOIN benchmark_returns USING (date)
WINDOW frame AS (PARTITION BY market, symbol ORDER BY date ROWS 59 PRECEDING)
QUALIFY count(*) OVER frame = 60
