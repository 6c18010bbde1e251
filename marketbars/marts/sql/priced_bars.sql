-- The bars with a finite, positive close, and their return on the listing's previous such bar.
SELECT *, lag(close) OVER (PARTITION BY market, symbol ORDER BY date) AS prev_close,
       (close - prev_close) / prev_close AS daily_return
FROM {{union_markets}}
WHERE isfinite(close) AND close > 0
