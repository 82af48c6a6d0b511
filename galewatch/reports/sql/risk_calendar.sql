SELECT city_name, month_start,
    count(*) FILTER (risk_level = 'faible')::INT AS faible,
    count(*) FILTER (risk_level = 'modere')::INT AS modere,
    count(*) FILTER (risk_level = 'eleve')::INT AS eleve,
    count(*) FILTER (risk_level = 'critique')::INT AS critique,
    (count(*) - faible - modere - eleve - critique)::INT AS unrated,
    (day(last_day(month_start)) - count(*))::INT AS missing
FROM (SELECT *, date_trunc('month', forecast_date)::DATE AS month_start FROM {{star_join}})
GROUP BY city_name, month_start
