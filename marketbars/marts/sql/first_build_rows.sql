FROM raw_ohlcv WHERE loaded_at < TIMESTAMP '2024-11-09'
