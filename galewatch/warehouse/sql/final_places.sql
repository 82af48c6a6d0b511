-- The coordinates that each city of the rows in `loaded` ends up with.
SELECT city_name, l.lat, l.lng
FROM loaded l JOIN silver_forecasts s USING (seq, run_id)
GROUP BY city_name, run_id, s.latitude, s.longtitude, l.lat, l.lng
QUALIFY row_number() OVER (PARTITION BY city_name ORDER BY run_id DESC, min(seq) DESC) = 1
