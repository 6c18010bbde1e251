SELECT * EXCLUDE (market) FROM {{union_markets}} WHERE market = 'INTL'
