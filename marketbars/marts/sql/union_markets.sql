SELECT market, symbol, date, open, high, low, close, volume
FROM {{market_rows}}
QUALIFY row_number() OVER (
    PARTITION BY market, symbol, date ORDER BY close, open, high, low, volume
) = 1
