SELECT path_source, path_symbol, path_date, written_at,
       concat_ws(',',
           CASE WHEN source IS DISTINCT FROM path_source THEN 'source' END,
           CASE WHEN symbol IS DISTINCT FROM path_symbol THEN 'symbol' END,
           CASE WHEN date IS DISTINCT FROM path_date THEN 'date' END,
           CASE WHEN isnan(open) IS NOT FALSE THEN 'open' END,
           CASE WHEN isnan(high) IS NOT FALSE THEN 'high' END,
           CASE WHEN isnan(low) IS NOT FALSE THEN 'low' END,
           CASE WHEN isnan(close) IS NOT FALSE THEN 'close' END,
           CASE WHEN volume IS NULL THEN 'volume' END
       ) AS faults
FROM landed_bars
WHERE faults <> ''
