SELECT market, symbol, date, open / split_factor AS open, high / split_factor AS high,
       low / split_factor AS low, close / split_factor AS close, volume * split_factor AS volume,
       factors.close / split_factor * dividend_factor AS adj_close, split_factor, dividend_factor
FROM (
    SELECT bars.*, coalesce(product(ratio), 1) AS split_factor,
           coalesce(product(1 - payout / price), 1) AS dividend_factor
    FROM {{union_markets}} AS bars
    LEFT JOIN {{applied_notices}} AS notices
        ON notices.market = bars.market AND notices.symbol = bars.symbol AND ex_date > date
    GROUP BY ALL
) AS factors
