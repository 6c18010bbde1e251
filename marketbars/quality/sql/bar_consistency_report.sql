FROM (
    SELECT market, symbol, date, unnest([
        CASE WHEN least(open, high, low, close) <= 0
               OR NOT isfinite(greatest(open, high, low, close)) THEN 'bad_price' END,
        CASE WHEN low > high THEN 'low_above_high' END,
        CASE WHEN open NOT BETWEEN low AND high THEN 'open_outside' END,
        CASE WHEN close NOT BETWEEN low AND high THEN 'close_outside' END,
        CASE WHEN volume < 0 THEN 'negative_volume' END,
        CASE WHEN isodow(date) > 5 THEN 'weekend' END
    ]) AS problem
    FROM {{union_markets}}
)
WHERE problem IS NOT NULL
