-- The named facts with their city's region and population.
SELECT f.*, coalesce(country, 'unknown') AS country, coalesce(admin_name, 'unknown') AS admin_name,
    coalesce(population, 0) AS population
FROM {{star_join}} f LEFT JOIN {{first_listings}} ON city = city_name
