SELECT market, symbol, date, daily_return, -worst[13] AS var_95,
       -list_avg(worst) AS expected_shortfall_95, daily_return < worst[13] AS breach
FROM (
    SELECT *, list_sort(list(daily_return) OVER frame)[1:13] AS worst
    FROM {{listing_returns}}
    WINDOW frame AS (
        PARTITION BY market, symbol ORDER BY date ROWS BETWEEN 252 PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER frame = 252
)
