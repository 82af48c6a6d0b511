SELECT selection_id, v.*
FROM dashboard_selections JOIN {{forecast_view}} v
    ON {{passes_city_filter}} AND {{passes_period_filter}} AND {{passes_level_filter}}
