WITH bars AS {{priced_bars}},
splits AS (
    SELECT market, symbol, ratio, min(date) AS date
    FROM {{applied_notices}} JOIN bars USING (market, symbol)
    WHERE ratio <> 1 AND date >= ex_date
    GROUP BY market, symbol, ex_date, ratio
),
declared AS (SELECT market, symbol, date, product(ratio) AS declared_ratio FROM splits GROUP BY ALL)
SELECT market, symbol, date, close, prev_close, kind, declared_ratio,
       CASE WHEN declared_ratio IS NULL THEN if(kind = 'level_shift', 'undeclared', 'transient')
            WHEN greatest(prev_close, close * declared_ratio)
                 / least(prev_close, close * declared_ratio) >= 1.75 THEN 'contradicted'
            WHEN kind = 'level_shift' THEN 'confirmed'
            ELSE 'undetected' END AS status
FROM bars
LEFT JOIN (SELECT market, symbol, date, kind FROM {{price_jump_suspects}})
    USING (market, symbol, date)
LEFT JOIN declared USING (market, symbol, date)
WHERE kind IS NOT NULL OR declared_ratio IS NOT NULL
