SELECT * RENAME (latitude AS lat, longtitude AS lng) FROM silver_forecasts
