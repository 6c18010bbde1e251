WITH records AS MATERIALIZED (
    SELECT 'file' AS channel, file_id AS delivery, received_at AS sent_at, source, symbol, date,
           open, high, low, close, volume
    FROM {{ingest_vendor_files}}
    JOIN (SELECT file_id, received_at FROM vendor_files) USING (file_id)
    UNION ALL
    SELECT 'api', fetch_id, fetched_at, source, symbol, date, open, high, low, close, volume
    FROM {{accepted_records}}
),
bars AS (
    FROM records
    QUALIFY row_number() OVER (
        PARTITION BY channel, source, symbol, date
        ORDER BY sent_at DESC, delivery DESC, close, open, high, low, volume
    ) = 1
),
spans AS (
    SELECT channel, source, symbol, min(date) AS first_date, max(date) AS last_date
    FROM records
    GROUP BY channel, source, symbol, delivery
),
compared AS (
    SELECT source, symbol, date,
           CASE WHEN a.channel IS NULL THEN 'file_only' WHEN f.channel IS NULL THEN 'api_only'
                ELSE 'different' END AS status,
           concat_ws(',', if(f.open <> a.open, 'open', NULL), if(f.high <> a.high, 'high', NULL),
                     if(f.low <> a.low, 'low', NULL), if(f.close <> a.close, 'close', NULL),
                     if(f.volume <> a.volume, 'volume', NULL)) AS differing_columns,
           f.delivery AS file_id, a.delivery AS fetch_id, f.close AS file_close,
           a.close AS api_close, f.volume AS file_volume, a.volume AS api_volume
    FROM (FROM bars WHERE channel = 'file') AS f
    FULL JOIN (FROM bars WHERE channel = 'api') AS a USING (source, symbol, date)
)
FROM compared
WHERE differing_columns <> '' OR EXISTS (
    FROM spans
    WHERE spans.source = compared.source AND spans.symbol = compared.symbol
      AND status = if(channel = 'api', 'file_only', 'api_only')
      AND first_date < date AND date < last_date
)
