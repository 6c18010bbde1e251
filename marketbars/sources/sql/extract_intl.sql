FROM {{accepted_records}} WHERE source = 'yfinance'
