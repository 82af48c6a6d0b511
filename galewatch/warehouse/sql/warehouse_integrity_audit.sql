WITH cities AS (
    SELECT count(*) OVER (PARTITION BY city_name) > 1 AS duplicate_name,
        length(city_name) > 100 AS long_name,
        NOT EXISTS (FROM fact_weather_forecasts f WHERE f.city_id = c.city_id) AS city_without_facts
    FROM dim_cities c
), facts AS (
    SELECT count(city_id) OVER (PARTITION BY city_id, forecast_date) > 1 AS duplicate_key,
        city_id IS NULL AS null_city_id,
        city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM dim_cities) AS orphan_fact,
        temp_max + temp_min + precipitation_sum + precipitation_probability_max + wind_speed_max
            + wind_gusts_max IS NULL AS null_measure,
        temp_min > temp_max AS min_above_max,
        coalesce(risk_level <> {{level_of_score}}, true) AS level_mismatch
    FROM fact_weather_forecasts
)
SELECT *, (SELECT count(*) FROM cities) AS n_checked
FROM (
    UNPIVOT (SELECT count(nullif(COLUMNS(*), false)) FROM cities)
    ON COLUMNS(*) INTO NAME rule VALUE n_violations
)
UNION ALL
SELECT *, (SELECT count(*) FROM facts)
FROM (
    UNPIVOT (SELECT count(nullif(COLUMNS(*), false)) FROM facts)
    ON COLUMNS(*) INTO NAME rule VALUE n_violations
)
