-- A condition on a forecast and a selection.
start_date IS NULL OR end_date IS NULL OR forecast_date BETWEEN start_date AND end_date
