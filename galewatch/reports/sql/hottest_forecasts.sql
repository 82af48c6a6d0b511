SELECT row_number() OVER (ORDER BY temp_max DESC NULLS FIRST, city_name)::INT AS position,
    temp_max, city_name
FROM {{star_join}}
QUALIFY position <= 5
ORDER BY position
