-- Files and data rows per distributor and file date.
SELECT distributor_id, file_date, count(*) AS files, CAST(sum(row_count) AS BIGINT) AS total_rows
FROM feed_deliveries WHERE distributor_id IS NOT NULL AND file_date IS NOT NULL GROUP BY distributor_id, file_date
