SELECT *, people / nullif(sum(people) OVER (PARTITION BY forecast_date), 0) AS share
FROM (
    SELECT forecast_date, coalesce(risk_level, 'unknown') AS risk_level, count(*) AS n_cities,
        sum(population)::BIGINT AS people
    FROM {{regional_facts}} GROUP BY ALL
)
