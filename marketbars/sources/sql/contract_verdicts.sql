-- Applies the bar contract to a relation numeric_rows, which the including statement defines.
SELECT *,
       concat_ws(',',
           CASE WHEN symbol IS NULL THEN 'symbol' END,
           CASE WHEN date IS NULL THEN 'date' END,
           CASE WHEN (isfinite(open) AND open > 0) IS NOT TRUE THEN 'open' END,
           CASE WHEN (isfinite(high) AND high > 0) IS NOT TRUE THEN 'high' END,
           CASE WHEN (isfinite(low) AND low > 0) IS NOT TRUE THEN 'low' END,
           CASE WHEN (isfinite(close) AND close > 0) IS NOT TRUE THEN 'close' END,
           CASE WHEN (volume >= 0) IS NOT TRUE THEN 'volume' END
       ) AS errors
FROM (
    SELECT * REPLACE (
        nullif(upper(regexp_replace(symbol, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), '')
            AS symbol,
        try_cast(regexp_extract(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS date
    )
    FROM numeric_rows
)
