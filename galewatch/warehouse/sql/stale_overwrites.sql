SELECT city, date,
    l.seq AS last_seq, l.extracted_at AS last_extracted_at, l.temperature_max AS last_temperature,
    n.seq AS newest_seq, n.extracted_at AS newest_extracted_at,
    n.temperature_max AS newest_temperature
FROM {{last_arrivals}} l JOIN {{newest_forecasts}} n USING (city, date)
WHERE l.extracted_at < n.extracted_at
