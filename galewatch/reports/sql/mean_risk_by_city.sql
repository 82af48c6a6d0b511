-- The mean is rounded in whole hundredths, because DuckDB averages decimals as doubles.
SELECT city_name,
    (sign(total) * ((2 * abs(total) + n) // (2 * n)) * 0.01)::DECIMAL(6, 2) AS risque_moyen
FROM (
    SELECT city_name, sum(100 * risk_score)::BIGINT AS total, nullif(count(risk_score), 0) AS n
    FROM {{star_join}} GROUP BY ALL
)
ORDER BY 2 DESC NULLS FIRST, 1
