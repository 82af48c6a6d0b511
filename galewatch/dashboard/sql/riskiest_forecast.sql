SELECT selection_id, city_name, forecast_date, risk_score, risk_level
FROM {{filtered_forecasts}}
WHERE risk_score IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY selection_id ORDER BY risk_score DESC, forecast_date, city_name) = 1
