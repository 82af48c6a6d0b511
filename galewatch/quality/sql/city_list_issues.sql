WITH checked AS (
    SELECT src_pos, city,
        coalesce(city, '') = '' AS no_city,
        length(city) > 100 AS long_city,
        lat IS NULL OR lng IS NULL AS no_coordinates,
        lat NOT BETWEEN -90 AND 90 OR lng NOT BETWEEN -180 AND 180 AS impossible_coordinates,
        count(city) OVER earlier > 1 AND lat IS NOT DISTINCT FROM first(lat) OVER earlier
            AND lng IS NOT DISTINCT FROM first(lng) OVER earlier AS repeated_line,
        count(city) OVER earlier > 1 AND NOT repeated_line AS name_clash
    FROM city_list
    WINDOW earlier AS (PARTITION BY city ORDER BY src_pos)
)
SELECT src_pos, city, issue, issue IN ('no_city', 'long_city') AS blocks_load
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (src_pos, city)) INTO NAME issue VALUE applies)
WHERE applies
