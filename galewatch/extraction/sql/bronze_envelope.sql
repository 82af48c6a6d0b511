SELECT src_pos AS record_id, 0::BIGINT AS run_id, city, lat, lng, admin_name, body AS raw_response,
    replace(received_at::VARCHAR, ' ', 'T') AS extracted_at
FROM {{last_attempts}}
WHERE outcome = 'ok'
