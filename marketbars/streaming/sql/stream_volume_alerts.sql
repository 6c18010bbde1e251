WITH loads AS {{market_rows}},
arrivals AS (
    SELECT market, symbol, date, loaded_at AS alerted_at, volume
    FROM loads
    QUALIFY row_number() OVER (
        PARTITION BY market, symbol, date ORDER BY loaded_at, close, open, high, low, volume
    ) = 1
),
then_known AS (
    SELECT arrivals.*, loads.date AS earlier_date,
           min((close, open, high, low, loads.volume))[5] AS earlier_volume
    FROM arrivals JOIN loads USING (market, symbol)
    WHERE loads.date < arrivals.date AND loaded_at <= alerted_at
    GROUP BY ALL
)
SELECT market, symbol, date, alerted_at, volume,
       list_avg(max_by(earlier_volume, earlier_date, 20)) AS avg_volume_20d_prior
FROM then_known
GROUP BY ALL
HAVING count(*) >= 20 AND volume > 2 * avg_volume_20d_prior
