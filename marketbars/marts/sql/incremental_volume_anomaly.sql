WITH early AS {{first_build_rows}},
stored AS (WITH raw_ohlcv AS (FROM early) FROM {{volume_anomaly}}),
recent AS (FROM raw_ohlcv WHERE coalesce(date >= (SELECT max(date) - 30 FROM stored), true)),
fresh AS (WITH raw_ohlcv AS (FROM recent) FROM {{volume_anomaly}})
FROM {{upserted}}
