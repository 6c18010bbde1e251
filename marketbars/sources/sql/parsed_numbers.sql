-- Reads the prices and the volume of a relation text_rows, which the including statement defines.
SELECT * EXCLUDE (open, high, low, close, volume),
       try_cast(
           regexp_extract(
               COLUMNS('^(open|high|low|close)$'),
               '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1
           ) AS DOUBLE
       ),
       try_cast(regexp_extract(volume, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS volume
FROM text_rows
