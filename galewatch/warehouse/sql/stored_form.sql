-- The gold rows in `incoming`, cast for storage, with the rules that each breaks in `reasons`.
-- Doubles are rounded by way of their shortest text, so that 24.95 becomes 25.0.
WITH stored AS (
    SELECT run_id, seq, city AS city_name,
        TRY_CAST(lat::VARCHAR AS DECIMAL(9, 6)) AS lat,
        TRY_CAST(lng::VARCHAR AS DECIMAL(9, 6)) AS lng,
        date AS forecast_date,
        TRY_CAST(temperature_max::VARCHAR AS DECIMAL(4, 1)) AS temp_max,
        TRY_CAST(temperature_min::VARCHAR AS DECIMAL(4, 1)) AS temp_min,
        TRY_CAST(precipitation_sum::VARCHAR AS DECIMAL(5, 1)) AS precipitation_sum,
        TRY_CAST(trunc(precipitation_probability_max) AS INT) AS precipitation_probability_max,
        TRY_CAST(wind_speed_max::VARCHAR AS DECIMAL(5, 1)) AS wind_speed_max,
        TRY_CAST(wind_gusts_max::VARCHAR AS DECIMAL(5, 1)) AS wind_gusts_max,
        weather_code, risk_score::DECIMAL(5, 2) AS risk_score, risk_level,
        greatest(abs(i.temperature_max), abs(i.temperature_min)) >= 999.95
            OR greatest(abs(i.precipitation_sum), abs(i.wind_speed_max), abs(i.wind_gusts_max))
                >= 9999.95
            OR greatest(abs(i.lat), abs(i.lng)) >= 999.9999995 AS too_large
    FROM incoming i
)
SELECT * EXCLUDE (too_large),
    list_filter([
        CASE WHEN coalesce(city_name, '') = '' THEN 'no_city' END,
        CASE WHEN length(city_name) > 100 THEN 'long_city' END,
        CASE WHEN forecast_date IS NULL THEN 'no_date' END,
        CASE WHEN weather_code IS NULL THEN 'no_code' END,
        CASE WHEN too_large OR precipitation_probability_max IS NULL THEN 'out_of_range' END
    ], lambda rule: rule IS NOT NULL) AS reasons
FROM stored
