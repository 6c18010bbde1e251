FROM {{newest_records}} SEMI JOIN {{watch_list}} USING (source, symbol)
