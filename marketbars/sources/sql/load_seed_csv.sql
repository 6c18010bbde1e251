WITH files AS (
    SELECT csv_id,
           list_filter(regexp_split_to_array(body, '\r?\n'), lambda line: line <> '') AS lines
    FROM bar_csv_files
),
lines AS (
    SELECT csv_id, line, string_split(line, ',') AS fields
    FROM files, unnest(lines[2:]) AS data (line)
    WHERE lines[1] = 'source,symbol,date,open,high,low,close,volume'
)
SELECT csv_id, fields[1] AS source, fields[2] AS symbol, try_cast(fields[3] AS DATE) AS date,
       try_cast(fields[4] AS DOUBLE) AS open, try_cast(fields[5] AS DOUBLE) AS high,
       try_cast(fields[6] AS DOUBLE) AS low, try_cast(fields[7] AS DOUBLE) AS close,
       try_cast(fields[8] AS BIGINT) AS volume
FROM lines
QUALIFY bool_and(
    date IS NOT NULL AND volume IS NOT NULL AND regexp_full_match(
        line,
        '[^,]+,[^,]+,[0-9]{4}-[0-9]{2}-[0-9]{2}'
            || '(,[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?){4},[+-]?[0-9]+'
    )
) OVER (PARTITION BY csv_id)
