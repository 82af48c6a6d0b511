SELECT * FROM silver_forecasts
