SELECT DISTINCT source, symbol FROM {{universe_entries}}
