-- The bronze records with a struct `daily` of their lists.
SELECT *,
    json_transform(CASE WHEN json_valid(raw_response) THEN raw_response END, '{"daily": {
        "time": ["VARCHAR"], "temperature_2m_max": ["VARCHAR"], "temperature_2m_min": ["VARCHAR"],
        "precipitation_sum": ["VARCHAR"], "precipitation_probability_max": ["VARCHAR"],
        "wind_speed_10m_max": ["VARCHAR"], "wind_gusts_10m_max": ["VARCHAR"],
        "weather_code": ["VARCHAR"]}}').daily AS daily
FROM bronze_records
