WITH RECURSIVE rated AS (
    SELECT * FROM {{regional_facts}} WHERE risk_level IN ('faible', 'modere', 'eleve', 'critique')
), moves AS (
    SELECT a.country, a.risk_level AS from_level, b.risk_level AS to_level, count(*) AS n
    FROM rated a JOIN rated b ON a.city_id = b.city_id AND a.forecast_date + 1 = b.forecast_date
    GROUP BY ALL
), cells AS (
    SELECT *, unnest(['faible', 'modere', 'eleve', 'critique']) AS to_level
    FROM (
        SELECT DISTINCT country, unnest(['faible', 'modere', 'eleve', 'critique']) AS from_level
        FROM moves
    )
), chances AS (
    SELECT country, from_level, to_level,
        coalesce(coalesce(n, 0) / sum(n) OVER (PARTITION BY country, from_level),
            (from_level = to_level)::INT)::DOUBLE AS chance
    FROM cells LEFT JOIN moves USING (country, from_level, to_level)
), outlook AS (
    SELECT country, from_level, 1 AS days_ahead, to_level, chance AS probability FROM chances
    UNION ALL
    SELECT o.country, o.from_level, days_ahead + 1, c.to_level, sum(probability * chance)
    FROM outlook o JOIN chances c ON c.country = o.country AND c.from_level = o.to_level
    WHERE days_ahead < 14
    GROUP BY ALL
)
SELECT * FROM outlook
