WITH runs AS (
    SELECT DISTINCT ON (city, run_id) city, run_id, lat, lng
    FROM bronze_records WHERE city IS NOT NULL ORDER BY record_id DESC
), stretches AS (
    SELECT *,
        row_number() OVER (PARTITION BY city ORDER BY run_id)
            - row_number() OVER (PARTITION BY city, lat, lng ORDER BY run_id) AS stretch
    FROM runs
)
SELECT city, (row_number() OVER versions)::INT AS version, lat, lng, min(run_id) AS from_run_id,
    lead(min(run_id)) OVER versions AS to_run_id, count(*) AS n_runs
FROM stretches
GROUP BY city, lat, lng, stretch
WINDOW versions AS (PARTITION BY city ORDER BY min(run_id))
