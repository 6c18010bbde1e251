-- Every row of both extracts, typed, with the rules it breaks.
WITH text_rows AS (SELECT 'vnstock' AS source, * RENAME (time AS date) FROM vn_extract),
numeric_rows AS (
    FROM {{parsed_numbers}}
    UNION ALL BY NAME
    SELECT 'yfinance' AS source,
           * EXCLUDE (adj_close) REPLACE (try_cast(trunc(volume) AS BIGINT) AS volume)
    FROM intl_extract
)
FROM {{contract_verdicts}}
