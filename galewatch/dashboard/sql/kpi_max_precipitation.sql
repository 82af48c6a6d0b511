SELECT selection_id, max_precipitation FROM {{kpi_summary}}
