-- Every silver row with its categories, score and level.
SELECT *, {{level_of_score}} AS risk_level
FROM (
    SELECT *,
        CASE WHEN temperature_max < 30 OR isnan(temperature_max) THEN 'temperature bien'
            WHEN temperature_max < 40 THEN 'temperature moderee' ELSE 'temperature eleve'
        END AS temp_category,
        CASE WHEN precipitation_sum < 5 OR isnan(precipitation_sum) THEN 'faibles pluies'
            WHEN precipitation_sum < 25 THEN 'pluie moderee' ELSE 'fortes pluies'
        END AS precip_category,
        CASE WHEN wind_speed_max < 30 OR isnan(wind_speed_max) THEN 'Calme'
            WHEN wind_speed_max < 50 THEN 'Vent modéré' ELSE 'Vent violent'
        END AS wind_category,
        {{score_of_row}} AS risk_score
    FROM {{renamed_silver}}
)
