WITH marked AS (
    SELECT *, lead(close) OVER in_order AS next_close,
           coalesce(abs(ln(close / prev_close)) >= ln(1.75)
                    AND abs(ln(close / next_close)) >= ln(1.75)
                    AND abs(ln(next_close / prev_close)) < ln(1.75), false) AS suspect
    FROM {{priced_bars}}
    WINDOW in_order AS (PARTITION BY market, symbol ORDER BY date)
),
streaks AS (
    SELECT *, count(*) FILTER (NOT suspect) OVER (PARTITION BY market, symbol ORDER BY date) AS run
    FROM marked
),
cleaned AS (
    FROM streaks QUALIFY row_number() OVER (PARTITION BY market, symbol, run ORDER BY date) % 2 = 1
),
shifts AS (
    SELECT market, symbol, date, close / lag(close) OVER in_order AS ratio,
           lead(close) OVER in_order / close AS next_ratio
    FROM cleaned
    WINDOW in_order AS (PARTITION BY market, symbol ORDER BY date)
    QUALIFY abs(ln(ratio)) >= ln(1.75) AND abs(ln(next_ratio)) < abs(ln(next_ratio * ratio))
),
scaled AS (
    SELECT *, (
        SELECT coalesce(product(ratio), 1) FROM shifts
        WHERE market = cleaned.market AND symbol = cleaned.symbol AND date > cleaned.date
    ) AS factor
    FROM cleaned
)
SELECT market, symbol, date, open * factor AS open, high * factor AS high, low * factor AS low,
       close * factor AS close, volume / factor AS volume, factor
FROM scaled
