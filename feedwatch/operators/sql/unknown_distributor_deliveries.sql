-- Deliveries of ids on no roster, per id.
SELECT distributor_id, count(*) AS rows, min(file_date) AS first_file_date, max(file_date) AS last_file_date,
       CAST(sum(row_count) AS BIGINT) AS total_rows
FROM feed_deliveries
WHERE distributor_id IS NULL OR distributor_id NOT IN (SELECT distributor_id FROM distributor_roster WHERE distributor_id IS NOT NULL)
GROUP BY distributor_id
