WITH ends AS (
    SELECT city, date,
        first(trunc(precipitation_probability_max) ORDER BY run_id, seq)::INT AS first_probability,
        last(trunc(precipitation_probability_max) ORDER BY run_id, seq)::INT AS last_probability
    FROM silver_forecasts
    WHERE city IS NOT NULL AND date IS NOT NULL AND precipitation_probability_max BETWEEN 0 AND 100
    GROUP BY city, date
)
SELECT city, date, CASE WHEN id IS NULL THEN 'first_row' ELSE 'warehouse' END AS kept_from,
    CASE WHEN id IS NULL THEN first_probability ELSE precipitation_probability_max END
        AS kept_probability,
    last_probability, last_probability::BIGINT - kept_probability AS difference
FROM ends LEFT JOIN {{star_join}} ON city = city_name AND date = forecast_date
WHERE kept_probability IS DISTINCT FROM last_probability
