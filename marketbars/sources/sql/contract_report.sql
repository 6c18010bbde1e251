SELECT source, fetch_id,
       first(symbol ORDER BY row_no) AS symbol,
       count(*) AS row_count,
       count(*) FILTER (errors <> '') AS bad_rows,
       bad_rows = 0 AS accepted,
       coalesce(array_to_string(
           (list(row_no || ':' || errors ORDER BY row_no) FILTER (errors <> ''))[1:10], ';'
       ), '') AS first_errors
FROM {{checked_rows}}
GROUP BY source, fetch_id
