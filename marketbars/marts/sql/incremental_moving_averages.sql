WITH early AS {{first_build_rows}},
stored AS (WITH raw_ohlcv AS (FROM early) FROM {{moving_averages}}),
recent AS (FROM raw_ohlcv WHERE coalesce(date >= (SELECT max(date) - 60 FROM stored), true)),
fresh AS (WITH raw_ohlcv AS (FROM recent) FROM {{moving_averages}})
FROM {{upserted}}
