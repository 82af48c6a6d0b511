SELECT forecast_date, updated_at, count(*) AS n_facts
FROM (
    SELECT forecast_date, updated_at FROM {{loaded_facts}}
    UNION ALL
    SELECT forecast_date, updated_at
    FROM fact_weather_forecasts ANTI JOIN dim_cities USING (city_id)
)
GROUP BY ALL
