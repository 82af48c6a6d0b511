-- An expression: the row's points for rain, gusts, wind and temperature.
[
    CASE WHEN isnan(precipitation_sum) THEN 0
        WHEN precipitation_sum >= 25 THEN 40 WHEN precipitation_sum >= 10 THEN 20 ELSE 0 END,
    CASE WHEN isnan(wind_gusts_max) THEN 0
        WHEN wind_gusts_max >= 70 THEN 30 WHEN wind_gusts_max >= 45 THEN 15 ELSE 0 END,
    CASE WHEN isnan(wind_speed_max) THEN 0
        WHEN wind_speed_max > 50 THEN 15 WHEN wind_speed_max >= 30 THEN 7.5 ELSE 0 END,
    CASE WHEN isnan(temperature_max) THEN 0
        WHEN temperature_max NOT BETWEEN 2 AND 40 THEN 15 WHEN temperature_max >= 35 THEN 7.5
        ELSE 0 END
]::DOUBLE[]
