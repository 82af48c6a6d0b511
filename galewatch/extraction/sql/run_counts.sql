SELECT count(*) AS attempted,
    count(*) FILTER (outcome = 'ok') AS succeeded,
    count(*) FILTER (outcome <> 'ok') AS failed,
    coalesce(sum(attempts), 0)::BIGINT AS requests,
    coalesce(sum(n_days) FILTER (outcome = 'ok'), 0)::BIGINT AS silver_rows
FROM {{last_attempts}}
