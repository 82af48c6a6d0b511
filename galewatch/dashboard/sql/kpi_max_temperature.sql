SELECT selection_id, max_temperature FROM {{kpi_summary}}
