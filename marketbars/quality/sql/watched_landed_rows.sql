FROM landed_bars
SEMI JOIN {{watch_list}} AS watched ON path_source = watched.source AND path_symbol = watched.symbol
