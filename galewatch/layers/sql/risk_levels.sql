SELECT seq, city, date, risk_score, risk_level FROM {{gold_rows}}
