SELECT seq, city, date, city_id FROM silver_forecasts JOIN dim_cities ON city = city_name
