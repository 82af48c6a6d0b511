SELECT city, date, CASE WHEN id IS NULL THEN 'insert' ELSE 'update' END AS action, id AS fact_id,
    f.risk_score AS old_score, f.risk_level AS old_level,
    w.risk_score::DECIMAL(5, 2) AS new_score, w.risk_level AS new_level,
    id IS NOT NULL AND f.risk_level IS DISTINCT FROM w.risk_level AS level_changed
FROM {{last_arrivals}} w LEFT JOIN {{star_join}} f ON city = city_name AND date = forecast_date
