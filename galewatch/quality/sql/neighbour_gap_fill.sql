WITH known AS (SELECT * FROM fact_weather_forecasts WHERE temp_max IS NOT NULL),
wanted AS (
    SELECT city_id,
        unnest((SELECT list(DISTINCT forecast_date) FROM fact_weather_forecasts)) AS forecast_date
    FROM dim_cities
    EXCEPT SELECT city_id, forecast_date FROM known
), donors AS (
    SELECT w.*, k.temp_max, 1 / greatest(distance_km, 1) AS weight
    FROM wanted w JOIN {{nearby_cities}} USING (city_id)
    JOIN known k ON k.city_id = other_id AND k.forecast_date = w.forecast_date
    QUALIFY row_number() OVER (
        PARTITION BY w.city_id, w.forecast_date ORDER BY distance_km, other_id) <= 3
)
SELECT city_id, forecast_date, count(weight)::INT AS n_donors,
    sum(weight * temp_max) / sum(weight) AS temp_estimate
FROM wanted LEFT JOIN donors USING (city_id, forecast_date)
GROUP BY ALL
