-- For each successful reminder per distributor and run, the next file delivered after the reminder day.
WITH r AS (
  SELECT distributor_id, run_id, min(ts) AS reminded_at FROM dispatch_log
  WHERE NOT contains(status, 'erro') AND distributor_id <> '???' GROUP BY distributor_id, run_id
), n AS (
  SELECT r.*, (SELECT min(d.file_date) FROM feed_deliveries d
               WHERE d.distributor_id = r.distributor_id AND d.file_date > CAST(r.reminded_at AS DATE)
                 AND d.file_date <= CAST(d.loaded_at AS DATE)) AS next_file_date
  FROM r
)
SELECT distributor_id, run_id, reminded_at, next_file_date,
       CAST(CASE WHEN next_file_date IS NULL THEN NULL
                 ELSE greatest(len(list_filter(generate_series(CAST(CAST(reminded_at AS DATE) AS TIMESTAMP), CAST(next_file_date AS TIMESTAMP), INTERVAL 1 DAY), lambda x: isodow(x) <= 5)), 0) - 1 END AS INTEGER) AS business_days_to_file
FROM n
