SELECT city_id, f.* EXCLUDE (city_id), city_name
FROM fact_weather_forecasts f JOIN dim_cities USING (city_id)
