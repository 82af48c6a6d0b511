WITH blocks AS (
    SELECT run_id, json_keys(document, '$.daily') AS keys,
        ['time', 'temperature_2m_max', 'temperature_2m_min', 'precipitation_sum',
            'precipitation_probability_max', 'wind_speed_10m_max', 'wind_gusts_10m_max',
            'weather_code'] AS wanted
    FROM (
        SELECT run_id, CASE WHEN json_valid(raw_response) THEN raw_response END AS document
        FROM bronze_records
    )
    WHERE json_type(document, '$.daily') = 'OBJECT'
)
SELECT run_id, field, list_contains(wanted, field) AS expected,
    count(*) FILTER (list_contains(keys, field)) AS n_present,
    count(*) FILTER (NOT list_contains(keys, field)) AS n_absent
FROM blocks
JOIN (SELECT DISTINCT run_id, unnest(keys || wanted) AS field FROM blocks) USING (run_id)
GROUP BY ALL
