SELECT DISTINCT reply_id, lat, lng, received_at, n_days, body
FROM {{classified_replies}}
WHERE outcome = 'ok'
