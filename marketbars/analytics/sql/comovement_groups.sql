WITH RECURSIVE pairs AS MATERIALIZED {{correlated_pairs}},
edges (market, member, neighbour) AS (
    SELECT market, symbol_a, symbol_b FROM pairs
    UNION ALL
    SELECT market, symbol_b, symbol_a FROM pairs
),
reachable (market, symbol, member) AS (
    SELECT market, symbol, symbol FROM {{priced_bars}}
    UNION
    SELECT market, symbol, neighbour FROM reachable JOIN edges USING (market, member)
)
SELECT market, symbol, min(member) AS group_symbol, count(*) AS group_size,
       (SELECT count(*) FROM edges WHERE market = reachable.market AND member = symbol) AS links
FROM reachable
GROUP BY market, symbol
