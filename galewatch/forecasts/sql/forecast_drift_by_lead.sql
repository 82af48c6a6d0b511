SELECT lead_days, measure, count(*) AS n_pairs, avg(error) AS bias, avg(abs(error)) AS mae,
    sqrt(avg(error * error)) AS rmse
FROM (
    UNPIVOT (
        SELECT lead_days,
            early.temperature_max - final.temperature_max AS temperature_max,
            early.precipitation_sum - final.precipitation_sum AS precipitation_sum,
            early.wind_speed_max - final.wind_speed_max AS wind_speed_max,
            early.wind_gusts_max - final.wind_gusts_max AS wind_gusts_max
        FROM {{forecast_pairs}}
    ) ON COLUMNS(* EXCLUDE (lead_days)) INTO NAME measure VALUE error
)
GROUP BY ALL
