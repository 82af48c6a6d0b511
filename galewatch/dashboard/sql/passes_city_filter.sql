-- A condition on a forecast and a selection.
coalesce(len(cities), 0) = 0 OR list_contains(cities, city_name)
