SELECT selection_id, temp_label, precipitation_label FROM {{dashboard_refresh}}
