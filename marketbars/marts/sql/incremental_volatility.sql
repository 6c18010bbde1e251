WITH refreshed_returns AS {{incremental_daily_returns}},
early AS {{first_build_rows}},
stored AS (WITH raw_ohlcv AS (FROM early) FROM {{volatility}}),
return_rows AS (
    FROM refreshed_returns WHERE coalesce(date >= (SELECT max(date) - 30 FROM stored), true)
),
fresh AS {{volatility_of_returns}}
FROM {{upserted}}
