SELECT city_name, forecast_date,
    (sum(precipitation_sum) OVER three_days)::DECIMAL(7, 1) AS rain_3d,
    (sum(precipitation_sum) OVER seven_days)::DECIMAL(7, 1) AS rain_7d,
    (count(precipitation_sum) OVER seven_days)::INT AS n_days_7d
FROM {{star_join}}
WINDOW three_days AS (PARTITION BY city_id ORDER BY forecast_date RANGE INTERVAL 2 DAY PRECEDING),
    seven_days AS (PARTITION BY city_id ORDER BY forecast_date RANGE INTERVAL 6 DAY PRECEDING)
