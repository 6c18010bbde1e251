WITH returns AS {{listing_returns}}
SELECT market, a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS common_days,
       corr(a.daily_return, b.daily_return) AS correlation
FROM returns AS a JOIN returns AS b USING (market, date)
WHERE a.symbol < b.symbol
GROUP BY ALL
HAVING common_days >= 60 AND correlation >= 0.8
   AND min(a.daily_return) < max(a.daily_return) AND min(b.daily_return) < max(b.daily_return)
