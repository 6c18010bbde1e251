WITH loaded_rows AS (
    FROM {{backfilled_rows}}
    SEMI JOIN (FROM {{backfill_statuses}} WHERE status = 'loaded') USING (source, date)
)
FROM {{raw_after_load}}
