-- Delivery and reminder history per roster distributor.
WITH ids AS (SELECT DISTINCT distributor_id FROM distributor_roster WHERE distributor_id IS NOT NULL),
d AS (
  SELECT distributor_id, min(file_date) AS first_file_date, max(file_date) AS last_file_date,
         count(DISTINCT file_date) AS delivery_days, count(*) AS files, CAST(sum(row_count) AS BIGINT) AS total_rows,
         count(DISTINCT tax_id) AS tax_ids
  FROM feed_deliveries GROUP BY distributor_id
), m AS (
  SELECT distributor_id, count(*) FILTER (WHERE NOT contains(status, 'erro')) AS reminders_sent, count(*) FILTER (WHERE contains(status, 'erro')) AS reminders_failed
  FROM dispatch_log GROUP BY distributor_id
)
SELECT i.distributor_id, d.first_file_date, d.last_file_date, coalesce(d.delivery_days, 0) AS delivery_days,
       coalesce(d.files, 0) AS files, coalesce(d.total_rows, 0) AS total_rows, coalesce(d.tax_ids, 0) AS tax_ids,
       coalesce(m.reminders_sent, 0) AS reminders_sent, coalesce(m.reminders_failed, 0) AS reminders_failed
FROM ids i LEFT JOIN d ON d.distributor_id = i.distributor_id LEFT JOIN m ON m.distributor_id = i.distributor_id
