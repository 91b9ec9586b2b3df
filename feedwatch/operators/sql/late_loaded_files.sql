-- Files loaded more than 2 days after their file date.
SELECT distributor_id, file_date, file_name, loaded_at,
       CAST(date_diff('day', file_date, CAST(loaded_at AS DATE)) AS INTEGER) AS lag_days
FROM feed_deliveries WHERE file_date IS NOT NULL AND date_diff('day', file_date, CAST(loaded_at AS DATE)) > 2
