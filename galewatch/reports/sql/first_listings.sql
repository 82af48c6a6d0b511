-- The first list row of each name.
SELECT DISTINCT ON (city) city, country, admin_name, population FROM city_list ORDER BY src_pos
