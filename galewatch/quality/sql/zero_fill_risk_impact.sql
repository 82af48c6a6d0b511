SELECT *,
    (SELECT {{level_of_score}} FROM (SELECT unfilled_score AS risk_score)) AS unfilled_level,
    (SELECT {{level_of_score}} FROM (SELECT filled_score AS risk_score)) AS filled_level
FROM (
    SELECT record_id, day_pos, city, {{score_of_row}} AS unfilled_score,
        unfilled_score + 15 AS filled_score
    FROM {{flattened_days}} WHERE temperature_max IS NULL
)
