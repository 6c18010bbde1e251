-- The accepted rows of the latest fetch of each source, symbol and date.
FROM {{accepted_records}}
QUALIFY rank() OVER (PARTITION BY source, symbol, date ORDER BY fetched_at DESC, fetch_id DESC) = 1
