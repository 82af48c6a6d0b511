-- The silver rows of the bronze runs that have no malformed date or time.
SELECT * EXCLUDE (bad_date, bad_timestamp)
FROM {{filled_days}}
QUALIFY count(coalesce(bad_date, bad_timestamp)) OVER (PARTITION BY run_id) = 0
