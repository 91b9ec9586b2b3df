-- Files, rows and late files per distributor and load day.
SELECT distributor_id, CAST(loaded_at AS DATE) AS load_date, count(*) AS files, CAST(sum(row_count) AS BIGINT) AS total_rows,
       count(*) FILTER (WHERE date_diff('day', file_date, CAST(loaded_at AS DATE)) > 2) AS late_files
FROM feed_deliveries WHERE distributor_id IS NOT NULL GROUP BY distributor_id, CAST(loaded_at AS DATE)
