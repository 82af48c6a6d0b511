SELECT record_id, day_pos, run_id, date, extracted_at, bad_date, bad_timestamp
FROM {{flattened_days}}
