-- The four features of each city that has them all.
SELECT * FROM (
    SELECT city_name,
        avg(temp_max)::DOUBLE AS mean_temp_max, avg(temp_min)::DOUBLE AS mean_temp_min,
        avg(precipitation_sum)::DOUBLE AS mean_precipitation,
        avg(wind_speed_max)::DOUBLE AS mean_wind
    FROM {{star_join}} GROUP BY city_name
)
WHERE COLUMNS(*) IS NOT NULL
