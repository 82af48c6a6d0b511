SELECT city_name, forecast_date, temp_max, (count(*) OVER baseline)::INT AS n_baseline,
    (temp_max - avg(temp_max) OVER baseline) / nullif(stddev_samp(temp_max) OVER baseline, 0)
        AS z_score
FROM {{star_join}}
WHERE temp_max IS NOT NULL
WINDOW baseline AS (
    PARTITION BY city_id ORDER BY forecast_date
    RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY n_baseline >= 10 AND min(temp_max) OVER baseline < max(temp_max) OVER baseline
    AND round(abs(z_score), 10) > 3
