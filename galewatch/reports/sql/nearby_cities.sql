-- Every two different cities up to 50 km apart, by the haversine formula.
SELECT a.city_id, b.city_id AS other_id,
    2 * 6371 * asin(sqrt(least(1, abs(
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)
    )))) AS distance_km
FROM dim_cities a JOIN dim_cities b ON a.city_id <> b.city_id
WHERE distance_km <= 50
