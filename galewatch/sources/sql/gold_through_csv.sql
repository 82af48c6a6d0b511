SELECT * REPLACE (nullif(city, '') AS city) FROM {{gold_rows}}
