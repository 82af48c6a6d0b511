SELECT min(seq) AS first_seq, city, latitude AS lat, longtitude AS lng, count(*) AS n_rows,
    count(*) OVER (PARTITION BY city) AS n_places,
    row_number() OVER (PARTITION BY city ORDER BY min(seq)) AS place_no
FROM silver_forecasts
GROUP BY city, latitude, longtitude
