SELECT selection_id, n_cities, max_temperature || ' °C' AS temp_label,
    max_precipitation || ' mm' AS precipitation_label, at_risk_periods, riskiest_city,
    {{alert_of_row}} AS alert
FROM {{kpi_summary}} LEFT JOIN {{riskiest_forecast}} USING (selection_id)
