SELECT city_name, lat, lng, forecast_date, risk_score, risk_level
FROM dim_cities JOIN fact_weather_forecasts USING (city_id)
