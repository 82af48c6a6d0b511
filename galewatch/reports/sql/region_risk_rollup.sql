SELECT week_start,
    ['region', 'country', NULL, 'all'][grouping(f.country, f.admin_name) + 1] AS scope,
    coalesce(f.country, 'all') AS country, coalesce(f.admin_name, 'all') AS admin_name,
    count(DISTINCT city_name) AS n_cities, count(*) AS n_periods,
    count(*) FILTER (risk_level IS DISTINCT FROM 'faible') AS at_risk_periods,
    avg(risk_score)::DOUBLE AS mean_score, max(temp_max) AS max_temp,
    max(precipitation_sum) AS max_precipitation
FROM (SELECT *, date_trunc('week', forecast_date)::DATE AS week_start FROM {{regional_facts}}) f
GROUP BY week_start, ROLLUP (f.country, f.admin_name)
