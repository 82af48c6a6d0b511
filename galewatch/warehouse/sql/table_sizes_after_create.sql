SELECT 'dim_cities' AS table_name, count(*) AS n_rows FROM dim_cities
UNION ALL
SELECT 'fact_weather_forecasts', count(*) FROM fact_weather_forecasts
