WITH examples AS (
    SELECT market, symbol, date,
           CASE WHEN isfinite(volatility_20d) AND volatility_20d > 1e-9 THEN volatility_20d END
               AS usable,
           ln(usable) AS x, ln(lag(usable, 20) OVER in_order) AS y,
           lead(usable, 20) OVER in_order AS actual_volatility, ln(actual_volatility) AS z,
           lead(date, 20) OVER in_order AS target_date
    FROM {{volatility}}
    WINDOW in_order AS (PARTITION BY market, symbol ORDER BY date)
    QUALIFY x + y IS NOT NULL
),
fits AS (
    SELECT market, var_pop(x) * var_pop(y) - pow(covar_pop(x, y), 2) AS determinant,
           (covar_pop(x, z) * var_pop(y) - covar_pop(y, z) * covar_pop(x, y)) / determinant AS a,
           (covar_pop(y, z) * var_pop(x) - covar_pop(x, z) * covar_pop(x, y)) / determinant AS b,
           avg(z) - a * avg(x) - b * avg(y) AS intercept
    FROM examples
    WHERE z IS NOT NULL AND target_date < DATE '2024-07-01'
    GROUP BY market
    HAVING determinant > 1e-12 * var_pop(x) * var_pop(y)
)
SELECT market, symbol, date, exp(intercept + a * x + b * y) AS predicted_volatility,
       actual_volatility
FROM examples LEFT JOIN fits USING (market)
WHERE date >= DATE '2024-07-01'
