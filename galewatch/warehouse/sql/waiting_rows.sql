-- The silver rows in stored form.
WITH incoming AS {{gold_rows}}
SELECT * FROM {{stored_form}}
