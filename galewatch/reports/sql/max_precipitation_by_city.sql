SELECT city_name, max(precipitation_sum) AS precipitation_max
FROM {{star_join}}
GROUP BY ALL
ORDER BY 2 DESC NULLS FIRST, 1
