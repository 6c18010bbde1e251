FROM {{priced_bars}} WHERE prev_close IS NOT NULL
