WITH answers (question, city_name, forecast_date, value) AS (
    SELECT 1, city_name, NULL::DATE, temp_max::DECIMAL(7, 2) FROM {{hottest_forecasts}}
    UNION ALL SELECT 2, city_name, NULL, precipitation_max FROM {{max_precipitation_by_city}}
    UNION ALL SELECT 3, city_name, NULL, risque_moyen FROM {{mean_risk_by_city}}
    UNION ALL SELECT 4, city_name, forecast_date, risk_score FROM {{risk_ranking}}
    UNION ALL SELECT 5, city_name, forecast_date, risk_score FROM {{peak_risk_day_per_city}}
)
SELECT question,
    row_number() OVER (
        PARTITION BY question ORDER BY value DESC NULLS FIRST, forecast_date, city_name
    )::INT AS position,
    city_name, forecast_date, value
FROM answers
QUALIFY position <= 5
