-- Each bronze record's daily lists as text; null where the response or the list is unusable.
SELECT record_id, city, lat, lng, extracted_at, unnest(daily)
FROM {{parsed_records}}
