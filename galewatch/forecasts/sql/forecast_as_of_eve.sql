WITH known AS (
    SELECT * FROM {{gold_rows}}
    WHERE extracted_at <= date - INTERVAL 12 HOUR
    QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY extracted_at DESC, seq DESC) = 1
)
SELECT city, date, seq, extracted_at, risk_score, risk_level
FROM (SELECT DISTINCT city, date FROM silver_forecasts) LEFT JOIN known USING (city, date)
WHERE city IS NOT NULL AND date IS NOT NULL
