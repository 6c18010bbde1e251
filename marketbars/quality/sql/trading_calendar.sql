SELECT source, date,
       ((date - first_day) // 30 + 1)::INT AS chunk_no,
       first_day + (chunk_no - 1) * 30 AS chunk_start,
       least(chunk_start + 29, last_day) AS chunk_end
FROM (SELECT DISTINCT source FROM {{watch_list}})
CROSS JOIN {{raw_weekdays}}
ANTI JOIN market_holidays USING (source, date)
