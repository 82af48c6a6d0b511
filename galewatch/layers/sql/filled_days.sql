-- Typed days with missing measures as 0.
SELECT record_id, day_pos, run_id, city, latitude, longtitude, date,
    coalesce(COLUMNS('^(temperature|precipitation|wind)_.*'), 0) AS '\0',
    weather_code, extracted_at, bad_date, bad_timestamp
FROM {{flattened_days}}
