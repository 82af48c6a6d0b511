-- Flattened days with every value typed or null, and the text of unreadable dates and times.
WITH numbers AS (
    SELECT record_id, day_pos, run_id, city, latitude, longtitude,
        date AS date_text, extracted_at AS time_text,
        TRY_CAST(
            regexp_extract(
                COLUMNS('^(temperature|precipitation|wind|weather)_.*'),
                '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'
            ) AS DOUBLE
        ) AS '\0'
    FROM {{days_as_text}}
), typed AS (
    SELECT * REPLACE (
            CASE WHEN weather_code = floor(weather_code) THEN TRY_CAST(weather_code AS INT) END
            AS weather_code
        ),
        TRY_CAST(regexp_extract(date_text, '^\d{4}-\d\d-\d\d$') AS DATE) AS date,
        TRY_CAST(regexp_extract(time_text, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?$') AS TIMESTAMP)
            AS extracted_at
    FROM numbers
)
SELECT record_id, day_pos, run_id, city, latitude, longtitude, date,
    COLUMNS('^(temperature|precipitation|wind|weather)_'), extracted_at,
    CASE WHEN date IS NULL THEN date_text END AS bad_date,
    CASE WHEN extracted_at IS NULL THEN time_text END AS bad_timestamp
FROM typed
