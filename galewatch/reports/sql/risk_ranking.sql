SELECT row_number() OVER (ORDER BY risk_score DESC NULLS FIRST, forecast_date, city_name)
        AS position,
    forecast_date, city_name, risk_score, risk_level
FROM {{star_join}}
ORDER BY position
