WITH ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY forecast_date ORDER BY risk_score DESC, city_name) AS place
    FROM {{star_join}} WHERE risk_score IS NOT NULL
)
SELECT t.forecast_date, t.place::INT AS position, t.city_name, t.risk_score, t.risk_level,
    y.place AS previous_position
FROM ranked t LEFT JOIN ranked y ON y.city_id = t.city_id AND y.forecast_date = t.forecast_date - 1
WHERE t.place <= 10
