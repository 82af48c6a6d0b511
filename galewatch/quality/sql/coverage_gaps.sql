SELECT city_name, forecast_date + 1 AS gap_start,
    lead(forecast_date) OVER (PARTITION BY city_id ORDER BY forecast_date) - 1 AS gap_end,
    (gap_end - forecast_date)::INT AS n_days
FROM {{star_join}}
QUALIFY n_days > 0
