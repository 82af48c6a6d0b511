WITH runs AS (
    SELECT run_id, row_number() OVER (ORDER BY run_id) AS turn FROM bronze_records GROUP BY run_id
), expected AS (
    SELECT *, unnest((SELECT list(DISTINCT city) FROM city_list WHERE city IS NOT NULL)) AS city
    FROM runs
), delivered AS (SELECT DISTINCT run_id, city, true AS seen FROM bronze_records)
SELECT run_id, city, max(run_id) FILTER (seen) OVER so_far AS last_seen_run_id,
    (turn - coalesce(max(turn) FILTER (seen) OVER so_far, 0))::INT AS missed_in_a_row
FROM expected LEFT JOIN delivered USING (run_id, city)
WINDOW so_far AS (PARTITION BY city ORDER BY run_id)
QUALIFY seen IS NULL
