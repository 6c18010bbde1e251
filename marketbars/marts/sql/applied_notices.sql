-- The notices of corporate actions that count and apply, with the last price before each.
WITH notices AS (
    SELECT if(source = 'vnstock', 'VN', 'INTL') AS market,
           upper(regexp_replace(symbol, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS ticker,
           ex_date, coalesce(split_ratio, 1) AS ratio, coalesce(dividend, 0) AS payout
    FROM corporate_actions
    WHERE source IN ('vnstock', 'yfinance') AND ticker <> '' AND ex_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY market, ticker, ex_date ORDER BY announced_at DESC, action_id DESC
    ) = 1
)
SELECT bars.market, symbol, ex_date, ratio, payout,
       arg_max(close, date) FILTER (date < ex_date AND isfinite(close) AND close > 0) AS price
FROM notices JOIN {{union_markets}} AS bars ON bars.market = notices.market AND symbol = ticker
GROUP BY bars.market, symbol, ex_date, ratio, payout
HAVING max(date) >= ex_date AND isfinite(ratio) AND ratio > 0 AND payout >= 0 AND payout < price
