SELECT record_id, day_pos, COLUMNS('^(temperature|precipitation|wind)_') FROM {{flattened_days}}
