SELECT DISTINCT city_name FROM {{star_join}} ORDER BY city_name
