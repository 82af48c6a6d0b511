SELECT seq, city, date, precipitation_sum, precip_category FROM {{gold_rows}}
