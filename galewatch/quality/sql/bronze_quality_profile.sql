WITH lists AS (
    FROM (SELECT run_id, len(daily.time) AS days, unnest(daily) FROM {{parsed_records}})
    UNPIVOT INCLUDE NULLS (elements FOR measure IN (
        temperature_2m_max, temperature_2m_min, precipitation_sum, precipitation_probability_max,
        wind_speed_10m_max, wind_gusts_10m_max, weather_code
    ))
), places AS (
    SELECT *, unnest(generate_series(1, greatest(days, len(elements)))) AS place
    FROM lists WHERE days > 0
), kinds AS (
    SELECT run_id, measure,
        CASE WHEN place > days THEN 'surplus'
            WHEN place > coalesce(len(elements), 0) THEN 'absent'
            WHEN elements[place] IS NULL THEN 'null'
            WHEN regexp_full_match(elements[place], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN 'numeric'
            ELSE 'junk' END AS kind
    FROM places
)
SELECT run_id, measure, count(*) FILTER (kind <> 'surplus') AS n_days,
    count(*) FILTER (kind = 'numeric') AS n_numeric, count(*) FILTER (kind = 'null') AS n_null,
    count(*) FILTER (kind = 'absent') AS n_absent, count(*) FILTER (kind = 'junk') AS n_junk,
    count(*) FILTER (kind = 'surplus') AS n_surplus
FROM kinds
GROUP BY ALL
