SELECT min(forecast_date) AS min_date, max(forecast_date) AS max_date FROM {{star_join}}
