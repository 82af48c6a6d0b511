WITH RECURSIVE wet AS (SELECT * FROM {{star_join}} WHERE precipitation_sum >= 25),
near AS (
    SELECT city_id, other_id FROM {{nearby_cities}} WHERE distance_km <= 25
    UNION ALL SELECT city_id, city_id FROM dim_cities
), links AS (
    SELECT a.id, b.id AS next_id
    FROM wet a JOIN near USING (city_id) JOIN wet b ON b.city_id = other_id
    WHERE abs(a.forecast_date - b.forecast_date) <= 1
), reached (id, source_id) AS (
    SELECT id, id FROM wet
    UNION
    SELECT next_id, source_id FROM reached JOIN links USING (id) WHERE source_id < next_id
)
SELECT system_id, min(forecast_date) AS first_date, max(forecast_date) AS last_date,
    count(DISTINCT city_id) AS n_cities, count(*) AS n_city_days,
    max(precipitation_sum) AS peak_precipitation
FROM wet JOIN (SELECT id, min(source_id) AS system_id FROM reached GROUP BY id) USING (id)
GROUP BY system_id
