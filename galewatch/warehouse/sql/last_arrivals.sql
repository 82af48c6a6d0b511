-- Each city-day's last gold row, in order of arrival.
SELECT * FROM {{gold_rows}}
WHERE city IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY run_id DESC, seq DESC) = 1
