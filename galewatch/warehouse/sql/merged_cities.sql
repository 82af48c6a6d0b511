-- The dimension, without new ids, after every storable waiting city is merged in.
WITH loaded AS (
    SELECT w.* FROM {{waiting_rows}} w JOIN silver_forecasts USING (seq)
    WHERE length(city) BETWEEN 1 AND 100
        AND coalesce(greatest(abs(latitude), abs(longtitude)), 0) < 999.9999995
)
SELECT city_name, city_id AS old_city_id, p.lat, p.lng,
    CASE WHEN city_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM {{final_places}} p LEFT JOIN dim_cities USING (city_name)
UNION ALL
SELECT city_name, city_id, lat, lng, 'kept' FROM dim_cities ANTI JOIN loaded USING (city_name)
