-- Every logged reply with its outcome and its number of days.
SELECT * EXCLUDE (document),
    CASE WHEN status IS NULL THEN 'no_answer'
        WHEN status >= 400 THEN 'http_error'
        WHEN document IS NULL THEN 'invalid_json'
        WHEN json_exists(document, '$.daily') THEN 'ok'
        ELSE 'no_daily' END AS outcome,
    coalesce(json_array_length(document, '$.daily.time'), 0)::INT AS n_days
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM api_replies)
