WITH RECURSIVE warned AS (SELECT * FROM {{star_join}} WHERE risk_score >= 35),
links AS (SELECT * FROM {{nearby_cities}} WHERE distance_km <= 25),
reached (forecast_date, city_id, source_id) AS (
    SELECT forecast_date, city_id, city_id FROM warned
    UNION
    SELECT r.forecast_date, other_id, source_id
    FROM reached r JOIN links USING (city_id)
    JOIN warned w ON w.city_id = other_id AND w.forecast_date = r.forecast_date
    WHERE source_id < other_id
), zoned AS (SELECT forecast_date, city_id, min(source_id) AS zone_id FROM reached GROUP BY ALL)
SELECT forecast_date, city_id, zone_id, count(*) OVER zone AS zone_size,
    max(risk_score) OVER zone AS zone_peak
FROM zoned JOIN warned USING (forecast_date, city_id)
WINDOW zone AS (PARTITION BY forecast_date, zone_id)
