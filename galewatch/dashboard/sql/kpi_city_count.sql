SELECT selection_id, n_cities FROM {{kpi_summary}}
