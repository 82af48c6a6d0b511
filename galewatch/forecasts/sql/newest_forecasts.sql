-- Each city-day's newest gold row, and how many rows it has in all.
SELECT *, count(*) OVER (PARTITION BY city, date) AS n_received
FROM {{gold_rows}}
WHERE city IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY extracted_at DESC, seq DESC) = 1
