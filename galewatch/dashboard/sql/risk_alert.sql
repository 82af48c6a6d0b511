SELECT selection_id, alert FROM {{dashboard_refresh}}
