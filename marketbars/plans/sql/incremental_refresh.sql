WITH new_raw AS MATERIALIZED {{raw_after_landing_load}}
FROM (WITH raw_ohlcv AS (FROM new_raw) FROM {{full_refresh}})
