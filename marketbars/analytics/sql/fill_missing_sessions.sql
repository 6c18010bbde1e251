WITH bars AS {{priced_bars}},
days AS (
    SELECT market, symbol, if(market = 'VN', 'vnstock', 'yfinance') AS source,
           unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM bars
    GROUP BY market, symbol
),
sessions AS (FROM days ANTI JOIN market_holidays USING (source, date) WHERE isodow(date) <= 5)
SELECT market, symbol, sessions.date, close, if(bars.date < sessions.date, 0, volume) AS volume,
       bars.date AS price_date, bars.date < sessions.date AS is_filled
FROM sessions ASOF JOIN bars USING (market, symbol, date)
