WITH loaded_rows AS (
    FROM {{watched_landed_rows}}
    SEMI JOIN {{batch_statuses}} AS batch
        ON path_source = batch.source AND path_date = batch.date AND status = 'loaded'
)
FROM {{raw_after_load}}
