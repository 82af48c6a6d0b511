-- Every listed city with the attempt that ends its fetch.
WITH queued AS (
    SELECT *, row_number() OVER (PARTITION BY lat, lng ORDER BY reply_id) AS attempts
    FROM (SELECT DISTINCT * FROM {{classified_replies}})
), tried AS (
    SELECT src_pos, city, lat, lng, admin_name, attempts::INT AS attempts, status, body,
        received_at, n_days, coalesce(outcome, 'no_answer') AS outcome,
        sum(coalesce(elapsed_ms, 10000)) OVER (PARTITION BY src_pos ORDER BY attempts)::BIGINT
            AS elapsed_ms
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS attempts FROM city_list)
    LEFT JOIN queued USING (lat, lng, attempts)
)
SELECT * FROM tried
WHERE attempts = 4 OR status NOT IN (429, 500, 502, 503, 504)
QUALIFY attempts = min(attempts) OVER (PARTITION BY src_pos)
