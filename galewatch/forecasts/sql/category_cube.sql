SELECT coalesce(temp_category, 'all') AS temp_category,
    coalesce(precip_category, 'all') AS precip_category,
    coalesce(wind_category, 'all') AS wind_category,
    count(*) AS n_city_days, count(DISTINCT city) AS n_cities
FROM {{newest_forecasts}} n
GROUP BY CUBE (n.temp_category, n.precip_category, n.wind_category)
HAVING count(*) > 0
