-- A valid object or array is nested, so its white space can change. Nothing else does.
SELECT * REPLACE (
    CASE WHEN json_valid(raw_response) AND regexp_matches(raw_response, '^\s*[\[{]')
        THEN trim(regexp_replace(raw_response, '[\r\n]', ' ', 'g'))
        ELSE raw_response END AS raw_response
)
FROM bronze_records
