WITH totals AS (
    SELECT city, count(*) AS n_days, sum(points[1]) AS rain_points, sum(points[2]) AS gust_points,
        sum(points[3]) AS wind_points, sum(points[4]) AS temperature_points
    FROM (SELECT city, {{points_of_row}} AS points FROM {{newest_forecasts}})
    GROUP BY city
)
SELECT *,
    CASE greatest(rain_points, gust_points, wind_points, temperature_points)
        WHEN 0 THEN 'none' WHEN rain_points THEN 'rain' WHEN gust_points THEN 'gust'
        WHEN wind_points THEN 'wind' ELSE 'temperature' END AS main_hazard
FROM totals
