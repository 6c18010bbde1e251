SELECT fetch_id, row_no, fetched_at, source, symbol, date, open, high, low, close, volume
FROM {{checked_rows}}
QUALIFY max(errors) OVER (PARTITION BY source, fetch_id) = ''
