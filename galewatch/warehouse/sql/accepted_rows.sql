-- The waiting rows of the runs that have no bad row.
SELECT * FROM {{waiting_rows}} QUALIFY max(len(reasons)) OVER (PARTITION BY run_id) = 0
