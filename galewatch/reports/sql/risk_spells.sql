WITH days AS (
    SELECT *,
        forecast_date - row_number() OVER (PARTITION BY city_id ORDER BY forecast_date)::INT
            AS spell
    FROM {{star_join}} WHERE risk_level IS DISTINCT FROM 'faible'
)
SELECT city_name, min(forecast_date) AS start_date, max(forecast_date) AS end_date,
    count(*)::INT AS n_days, max(risk_score) AS peak_score,
    first(forecast_date ORDER BY risk_score DESC, forecast_date) FILTER (risk_score IS NOT NULL)
        AS peak_date
FROM days
GROUP BY city_name, spell
