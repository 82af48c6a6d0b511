SELECT record_id, day_pos, city, date, COLUMNS('^(temperature|precipitation|wind|weather)_'),
    (6 - list_count([temperature_max, temperature_min, precipitation_sum,
        precipitation_probability_max, wind_speed_max, wind_gusts_max]))::INT AS n_missing
FROM {{flattened_days}}
