-- The named facts, without their ids, after the rows in `loaded` are applied in order.
WITH ordered AS (
    SELECT *,
        first_value(precipitation_probability_max) OVER arrivals AS first_probability,
        count(*) OVER arrivals AS n_merged,
        lead(run_id) OVER arrivals IS NULL AS is_last
    FROM loaded
    WINDOW arrivals AS (PARTITION BY city_name, forecast_date ORDER BY run_id, seq)
), before AS {{star_join}}
SELECT city_name, forecast_date, o.temp_max, o.temp_min, o.precipitation_sum,
    CASE WHEN b.id IS NULL THEN first_probability ELSE b.precipitation_probability_max END
        AS precipitation_probability_max,
    o.wind_speed_max, o.wind_gusts_max, o.weather_code, o.risk_score, o.risk_level,
    TIMESTAMP '2024-06-15 00:00:00' AS updated_at, n_merged
FROM ordered o LEFT JOIN before b USING (city_name, forecast_date)
WHERE is_last
UNION ALL BY NAME
SELECT * EXCLUDE (id, city_id), 0 AS n_merged
FROM before ANTI JOIN loaded USING (city_name, forecast_date)
