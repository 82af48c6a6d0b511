-- Rain from 5 mm now earns the 20 points that used to begin at 10 mm.
WITH rescored AS (
    SELECT id, city_id, forecast_date, old_score, old_level,
        {{score_of_row}}
            + CASE WHEN precipitation_sum >= 5 AND precipitation_sum < 10 THEN 20 ELSE 0 END
            AS risk_score
    FROM (
        SELECT * RENAME (
            temp_max AS temperature_max, risk_score AS old_score, risk_level AS old_level
        )
        FROM fact_weather_forecasts
    )
)
SELECT * EXCLUDE (risk_score), risk_score::DECIMAL(5, 2) AS new_score,
    {{level_of_score}} AS new_level
FROM rescored
WHERE old_score IS DISTINCT FROM new_score OR old_level IS DISTINCT FROM new_level
