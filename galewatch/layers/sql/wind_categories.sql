SELECT seq, city, date, wind_speed_max, wind_category FROM {{gold_rows}}
