SELECT seq, unnest(reasons) AS rule, run_id, true AS blocking FROM {{waiting_rows}}
UNION ALL
SELECT seq, 'repeated_key', run_id, false FROM silver_forecasts
WHERE city IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, city, date ORDER BY seq) > 1
UNION ALL
SELECT seq, 'unknown_city', run_id, false FROM silver_forecasts
WHERE city IS NOT NULL AND city NOT IN (SELECT city_name FROM dim_cities)
