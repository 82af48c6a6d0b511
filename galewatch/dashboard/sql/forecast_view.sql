SELECT city_name, forecast_date, temp_max, temp_min, precipitation_sum, risk_score, risk_level
FROM {{star_join}}
ORDER BY forecast_date, city_name
