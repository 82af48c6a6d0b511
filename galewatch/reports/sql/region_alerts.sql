SELECT country, admin_name, count(*) AS n_periods, count(DISTINCT city_name) AS n_cities,
    first({{alert_of_row}} ORDER BY risk_score DESC, forecast_date, city_name) AS alert
FROM {{regional_facts}}
WHERE forecast_date BETWEEN '2024-06-02' AND '2024-06-08' AND risk_score IS NOT NULL
    AND risk_level IN ('modere', 'eleve', 'critique')
GROUP BY ALL
