-- One row per record and day, values still as text.
SELECT record_id, day_pos::INT AS day_pos, run_id, city, lat AS latitude, lng AS longtitude,
    daily.time[day_pos + 1] AS date,
    daily.temperature_2m_max[day_pos + 1] AS temperature_max,
    daily.temperature_2m_min[day_pos + 1] AS temperature_min,
    daily.precipitation_sum[day_pos + 1] AS precipitation_sum,
    daily.precipitation_probability_max[day_pos + 1] AS precipitation_probability_max,
    daily.wind_speed_10m_max[day_pos + 1] AS wind_speed_max,
    daily.wind_gusts_10m_max[day_pos + 1] AS wind_gusts_max,
    daily.weather_code[day_pos + 1] AS weather_code,
    extracted_at
FROM (SELECT *, unnest(range(len(daily.time))) AS day_pos FROM {{parsed_records}})
