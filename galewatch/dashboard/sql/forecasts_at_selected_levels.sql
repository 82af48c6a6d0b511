SELECT selection_id, v.*
FROM dashboard_selections JOIN {{forecast_view}} v ON {{passes_level_filter}}
