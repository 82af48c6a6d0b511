SELECT src_pos, city, attempts, status, elapsed_ms, outcome FROM {{last_attempts}}
