SELECT seq, city, date, temperature_max, temp_category FROM {{gold_rows}}
