-- Distinct delivery dates and files per distributor and ISO weekday.
SELECT distributor_id, CAST(isodow(file_date) AS INTEGER) AS weekday, count(DISTINCT file_date) AS dates, count(*) AS files
FROM feed_deliveries WHERE distributor_id IS NOT NULL AND file_date IS NOT NULL GROUP BY distributor_id, isodow(file_date)
