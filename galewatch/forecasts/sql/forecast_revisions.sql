SELECT city, date, row_number() OVER revisions AS revision_no, seq, extracted_at AS valid_from,
    lead(extracted_at) OVER revisions AS valid_to,
    temperature_max - lag(temperature_max) OVER revisions AS temperature_change,
    precipitation_sum - lag(precipitation_sum) OVER revisions AS precipitation_change,
    wind_gusts_max - lag(wind_gusts_max) OVER revisions AS gust_change
FROM silver_forecasts
WHERE city IS NOT NULL AND date IS NOT NULL
    AND seq IN (SELECT max(seq) FROM silver_forecasts GROUP BY city, date, extracted_at)
WINDOW revisions AS (PARTITION BY city, date ORDER BY extracted_at)
