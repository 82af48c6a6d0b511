-- Each city-day's newest plausible gold row for every lead.
SELECT *, (date - extracted_at::DATE)::INT AS lead_days
FROM {{gold_rows}}
WHERE city IS NOT NULL AND date IS NOT NULL
    AND COLUMNS('^(temperature|precipitation|wind)_(.*_)?(max|min|sum)$') BETWEEN -500 AND 500
QUALIFY row_number() OVER (
    PARTITION BY city, date, lead_days ORDER BY extracted_at DESC, seq DESC) = 1
