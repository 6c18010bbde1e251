SELECT market, symbol, min(date) AS start_date, max(date) AS end_date, count(*) AS bars, close,
       count(*) FILTER (volume = 0) AS zero_volume_bars
FROM (
    SELECT *, row_number() OVER (PARTITION BY market, symbol ORDER BY date)
              - row_number() OVER (PARTITION BY market, symbol, close ORDER BY date) AS island
    FROM {{union_markets}}
)
GROUP BY market, symbol, close, island
HAVING bars >= 5
