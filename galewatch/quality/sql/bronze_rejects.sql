WITH defects AS (
    SELECT record_id, count(bad_date) AS bad_dates, count(bad_timestamp) AS bad_times
    FROM {{flattened_days}} GROUP BY record_id
)
SELECT record_id, run_id, city,
    CASE WHEN raw_response IS NULL THEN 'no_response'
        WHEN NOT json_valid(raw_response) THEN 'invalid_json'
        WHEN bad_dates IS NULL THEN 'no_days'
        WHEN bad_dates > 0 THEN 'bad_date'
        WHEN bad_times > 0 THEN 'bad_timestamp' END AS reason,
    reason IN ('bad_date', 'bad_timestamp') AS fails_run
FROM bronze_records LEFT JOIN defects USING (record_id)
WHERE reason IS NOT NULL
