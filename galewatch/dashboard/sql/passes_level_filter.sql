-- A condition on a forecast and a selection.
coalesce(len(risk_levels), 0) = 0 OR list_contains(risk_levels, risk_level)
