FROM {{accepted_records}} WHERE source = 'vnstock'
