SELECT * EXCLUDE (run_id, reasons) FROM {{waiting_rows}} WHERE len(reasons) = 0
