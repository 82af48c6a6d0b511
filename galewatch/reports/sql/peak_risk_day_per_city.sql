SELECT DISTINCT ON (city_name) city_name, forecast_date, risk_score, risk_level
FROM {{risk_ranking}}
ORDER BY position
