SELECT seq, city, date, temperature_max, precipitation_sum, wind_speed_max, wind_gusts_max,
    risk_score
FROM {{gold_rows}}
