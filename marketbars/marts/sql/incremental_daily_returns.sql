WITH early AS {{first_build_rows}},
stored AS (WITH raw_ohlcv AS (FROM early) FROM {{daily_returns}}),
recent AS (FROM raw_ohlcv WHERE coalesce(date >= (SELECT max(date) - 10 FROM stored), true)),
fresh AS (WITH raw_ohlcv AS (FROM recent) FROM {{daily_returns}})
FROM {{upserted}}
