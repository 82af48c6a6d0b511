-- The cities, without their ids, of a warehouse that holds only the acceptable waiting runs.
WITH loaded AS {{accepted_rows}}, days AS (
    SELECT * FROM loaded
    QUALIFY row_number() OVER (
        PARTITION BY city_name, forecast_date ORDER BY run_id DESC, seq DESC) = 1
)
SELECT city_name, p.lat, p.lng, count(*) AS n_facts, min(forecast_date) AS first_date,
    max(forecast_date) AS last_date, max(temp_max) AS highest_temp
FROM days JOIN {{final_places}} p USING (city_name)
GROUP BY ALL
