-- The hand-kept list with cleaned symbols, repeats included.
SELECT source, cleaned AS symbol
FROM (
    SELECT source,
           upper(regexp_replace(symbol, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS cleaned
    FROM symbol_universe
)
WHERE cleaned <> ''
