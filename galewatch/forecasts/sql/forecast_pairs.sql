-- Each early forecast beside the final one of its city and date, both as structs.
WITH leads AS {{forecasts_by_lead}}
SELECT early.lead_days, early, final
FROM leads early JOIN leads final USING (city, date)
WHERE early.lead_days >= 1 AND final.lead_days = 0
