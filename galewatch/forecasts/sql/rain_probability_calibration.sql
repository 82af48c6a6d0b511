SELECT lead_days, least(floor(early.precipitation_probability_max / 10) * 10, 90)::INT AS bin_start,
    count(*) AS n_pairs, avg(early.precipitation_probability_max) AS mean_probability,
    avg(CASE WHEN final.precipitation_sum >= 0.1 THEN 100 ELSE 0 END) AS wet_percent
FROM {{forecast_pairs}}
WHERE early.precipitation_probability_max BETWEEN 0 AND 100
GROUP BY ALL
