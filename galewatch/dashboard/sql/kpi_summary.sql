SELECT selection_id, count(DISTINCT f.city_name) AS n_cities, max(temp_max) AS max_temperature,
    max(precipitation_sum) AS max_precipitation,
    count(*) FILTER (f.risk_level IS DISTINCT FROM 'faible') AS at_risk_periods,
    r.city_name AS riskiest_city
FROM {{filtered_forecasts}} f LEFT JOIN {{riskiest_forecast}} r USING (selection_id)
GROUP BY ALL
