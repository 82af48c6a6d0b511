-- An expression: the alert line for a named fact.
'Ville : ' || city_name || ' | Date : ' || forecast_date
    || ' | Score : ' || printf('%.1f', risk_score::DOUBLE)
    || ' | Niveau : ' || coalesce(risk_level, 'None')
