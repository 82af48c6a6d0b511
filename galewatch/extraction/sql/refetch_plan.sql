SELECT lat, lng, min(src_pos) AS first_src_pos, count(*) AS n_list_rows, outcome
FROM {{last_attempts}}
WHERE lat IS NOT NULL AND lng IS NOT NULL
    AND (outcome IN ('no_answer', 'invalid_json') OR status IN (429, 500, 502, 503, 504))
GROUP BY ALL
