-- Each CSV delivery split into its header and data lines, with its verdict.
SELECT file_id, source, symbol,
       list_filter(regexp_split_to_array(coalesce(body, ''), '\r?\n'), lambda line: line <> '')
           AS lines,
       coalesce(lines[1], '') AS present_columns,
       string_split(present_columns, ',') AS header,
       CASE WHEN source = 'yfinance' AND split_part(lines[2], ',', 1) = 'Ticker' THEN lines[3:]
            ELSE lines[2:] END AS data,
       CASE source WHEN 'vnstock' THEN ['time', 'open', 'high', 'low', 'close', 'volume']
                   WHEN 'yfinance' THEN ['Open', 'High', 'Low', 'Close', 'Volume']
                   ELSE [] END AS required,
       list_filter(required, lambda name: NOT list_contains(header, name)) AS missing,
       CASE WHEN len(required) = 0 THEN 'unknown_source'
            WHEN len(data) = 0 THEN 'empty'
            WHEN len(missing) > 0 THEN 'drift'
            ELSE 'ok' END AS status
FROM vendor_files
