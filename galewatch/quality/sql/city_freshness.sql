SELECT city_name, count(id) AS n_facts, max(forecast_date) AS last_date,
    max(updated_at) AS last_update,
    (max(max(forecast_date)) OVER () - max(forecast_date))::INT AS days_behind,
    EXISTS (FROM city_list WHERE city = city_name) AS listed
FROM dim_cities LEFT JOIN fact_weather_forecasts USING (city_id)
GROUP BY city_name
