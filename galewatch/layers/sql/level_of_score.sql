-- An expression: the level of the row's risk_score.
CASE WHEN risk_score < 35 THEN 'faible' WHEN risk_score < 50 THEN 'modere'
    WHEN risk_score < 80 THEN 'eleve' WHEN risk_score >= 80 THEN 'critique' END
