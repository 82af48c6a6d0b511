SELECT selection_id, at_risk_periods FROM {{kpi_summary}}
