SELECT city_id, city_name, min(city_id) OVER variants AS group_city_id,
    count(*) OVER variants AS group_size
FROM dim_cities
WINDOW variants AS (
    PARTITION BY trim(replace(translate(lower(strip_accents(city_name)), 'ςı', 'σi'), 'ß', 'ss'), ' ')
)
QUALIFY group_size > 1
