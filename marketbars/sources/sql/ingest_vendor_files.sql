WITH lines AS (
    SELECT file_id, source, symbol, header, required[-5:] AS names,
           generate_subscripts(data, 1)::INT AS line_no, string_split(unnest(data), ',') AS fields
    FROM {{inspected_files}}
    WHERE status = 'ok'
),
text_rows AS (
    SELECT file_id, line_no, source, symbol,
           fields[coalesce(list_position(header, if(source = 'vnstock', 'time', 'Date')), 1)]
               AS date,
           fields[list_position(header, names[1])] AS open,
           fields[list_position(header, names[2])] AS high,
           fields[list_position(header, names[3])] AS low,
           fields[list_position(header, names[4])] AS close,
           fields[list_position(header, names[5])] AS volume
    FROM lines
),
numeric_rows AS {{parsed_numbers}}
SELECT file_id, line_no, source, symbol, date, open, high, low, close, volume
FROM {{contract_verdicts}}
QUALIFY max(errors) OVER (PARTITION BY file_id) = ''
