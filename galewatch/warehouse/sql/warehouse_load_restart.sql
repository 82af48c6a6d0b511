WITH accepted AS (SELECT DISTINCT run_id, city_name, forecast_date FROM {{accepted_rows}}),
before AS {{star_join}},
effects AS (
    SELECT run_id, city_name,
        city_name IN (SELECT city_name FROM dim_cities)
            OR city_name IN (SELECT city_name FROM accepted e WHERE e.run_id < a.run_id)
            AS had_city,
        EXISTS (FROM before b WHERE b.city_name = a.city_name AND b.forecast_date = a.forecast_date)
            OR run_id > min(run_id) OVER (PARTITION BY city_name, forecast_date) AS had_fact
    FROM accepted a
), runs AS (
    SELECT run_id, count(*) AS n_rows, count(*) FILTER (len(reasons) > 0) AS n_bad
    FROM {{waiting_rows}} GROUP BY run_id
)
SELECT run_id, CASE WHEN n_bad > 0 THEN 'refused' ELSE 'loaded' END AS status, n_rows, n_bad,
    count(DISTINCT city_name) FILTER (NOT had_city) AS new_cities,
    count(*) FILTER (NOT had_fact) AS n_inserted,
    count(*) FILTER (had_fact) AS n_updated
FROM runs LEFT JOIN effects USING (run_id)
GROUP BY ALL
