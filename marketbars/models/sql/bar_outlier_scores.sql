-- The distance by successive regression: each feature's residual on the ones before, standardised.
WITH features AS (
    SELECT market, symbol, date, ln(close / lag(close) OVER in_order) AS x, ln(high / low) AS y,
           ln((volume + 1.0::DOUBLE) / (lag(volume) OVER in_order + 1.0::DOUBLE)) AS z
    FROM {{priced_bars}}
    WHERE isfinite(high) AND high > 0 AND isfinite(low) AND low > 0 AND volume >= 0
    WINDOW in_order AS (PARTITION BY market, symbol ORDER BY date)
    QUALIFY x IS NOT NULL
),
without_x AS (
    SELECT * REPLACE (y - x * regr_slope(y, x) OVER (PARTITION BY market) AS y,
                      z - x * regr_slope(z, x) OVER (PARTITION BY market) AS z)
    FROM features
    QUALIFY var_samp(x) OVER (PARTITION BY market) > 1e-20
),
without_y AS (
    SELECT * REPLACE (z - y * regr_slope(z, y) OVER (PARTITION BY market) AS z)
    FROM without_x
    QUALIFY var_samp(y) OVER (PARTITION BY market) > 1e-20
),
scores AS (
    SELECT market, symbol, date,
           pow(x - avg(x) OVER peers, 2) / var_samp(x) OVER peers
           + pow(y - avg(y) OVER peers, 2) / var_samp(y) OVER peers
           + pow(z - avg(z) OVER peers, 2) / var_samp(z) OVER peers AS score
    FROM without_y
    WINDOW peers AS (PARTITION BY market)
    QUALIFY var_samp(z) OVER peers > 1e-20
)
SELECT market, symbol, date, score, score > 16.27 AS is_outlier
FROM features LEFT JOIN scores USING (market, symbol, date)
