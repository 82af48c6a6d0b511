WITH loaded AS (SELECT * FROM {{waiting_rows}} WHERE len(reasons) = 0)
SELECT * FROM {{merged_facts}} WHERE n_merged > 0
