SELECT lead_days,
    count(*) FILTER (early.risk_score >= 35 AND final.risk_score >= 35) AS hits,
    count(*) FILTER (early.risk_score >= 35 AND final.risk_score < 35) AS false_alarms,
    count(*) FILTER (early.risk_score < 35 AND final.risk_score >= 35) AS misses,
    count(*) FILTER (early.risk_score < 35 AND final.risk_score < 35) AS quiet
FROM {{forecast_pairs}}
GROUP BY lead_days
