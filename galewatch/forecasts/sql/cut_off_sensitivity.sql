WITH standard AS (
    SELECT MAP {
        'moderate_rain': 10, 'severe_rain': 25, 'moderate_gust': 45, 'severe_gust': 70,
        'moderate_wind': 30, 'severe_wind': 50, 'moderate_heat': 35, 'severe_heat': 40,
        'severe_cold': 2
    }::MAP(VARCHAR, DOUBLE) AS limits
), variants AS (
    SELECT cut_off, round(limits[cut_off] * factor, 6) AS moved_to,
        map_concat(limits, MAP {cut_off: moved_to}) AS c
    FROM (
        SELECT *, unnest([0.9, 1.1]) AS factor
        FROM (SELECT *, unnest(map_keys(limits)) AS cut_off FROM standard)
    )
), days AS (
    SELECT risk_score,
        nullif(precipitation_sum, 'NaN') AS rain, nullif(wind_gusts_max, 'NaN') AS gust,
        nullif(wind_speed_max, 'NaN') AS wind, nullif(temperature_max, 'NaN') AS heat,
        unnest((SELECT list(variants) FROM variants), max_depth := 2)
    FROM {{newest_forecasts}}
), rescored AS (
    SELECT cut_off, moved_to,
        if(rain >= c['severe_rain'], 40, if(rain >= c['moderate_rain'], 20, 0))
            + if(gust >= c['severe_gust'], 30, if(gust >= c['moderate_gust'], 15, 0))
            + if(wind > c['severe_wind'], 15, if(wind >= c['moderate_wind'], 7.5, 0))
            + if(heat > c['severe_heat'] OR heat < c['severe_cold'], 15,
                if(heat >= c['moderate_heat'], 7.5, 0)) AS score,
        (score >= 35)::INT + (score >= 50)::INT + (score >= 80)::INT
            - (risk_score >= 35)::INT - (risk_score >= 50)::INT - (risk_score >= 80)::INT AS shift
    FROM days
)
SELECT cut_off, moved_to, count(*) FILTER (shift > 0) AS n_raised,
    count(*) FILTER (shift < 0) AS n_lowered
FROM rescored
GROUP BY ALL
