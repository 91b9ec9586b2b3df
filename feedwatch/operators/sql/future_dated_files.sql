-- Deliveries dated after the day they were loaded.
SELECT distributor_id, tax_id, file_date, file_name, loaded_at,
       CAST(date_diff('day', CAST(loaded_at AS DATE), file_date) AS INTEGER) AS days_ahead
FROM feed_deliveries WHERE file_date > CAST(loaded_at AS DATE)
