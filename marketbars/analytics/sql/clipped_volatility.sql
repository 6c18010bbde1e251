WITH RECURSIVE series AS (
    SELECT market, symbol, count(*) AS return_count, list(daily_return) AS returns
    FROM {{listing_returns}}
    GROUP BY ALL
    HAVING return_count >= 20
),
passes (market, symbol, return_count, rounds, kept) AS (
    SELECT market, symbol, return_count, 0, returns FROM series
    UNION ALL
    SELECT market, symbol, return_count, rounds + 1,
           list_filter(kept, lambda value: abs(value - mean) <= 3 * deviation) AS remaining
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS deviation FROM passes)
    WHERE list_min(kept) < list_max(kept) AND len(remaining) < len(kept)
)
SELECT market, symbol, return_count, len(kept) AS kept_count, rounds,
       list_stddev_samp(kept) * sqrt(252) AS volatility_annualized
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY market, symbol)
