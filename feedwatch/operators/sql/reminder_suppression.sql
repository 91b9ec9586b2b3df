-- Late rows of 2024-12-31 reminded successfully within the last 2 days.
WITH rollup AS (
  SELECT distributor_id, tax_id, max(invoice_date) AS last_invoice_date, max(file_date) AS last_file_date,
         CAST(sum(row_count) AS BIGINT) AS total_rows
  FROM feed_deliveries GROUP BY distributor_id, tax_id
), cons AS (
  SELECT r.*, u.tax_id, u.last_invoice_date, u.last_file_date, u.total_rows
  FROM distributor_roster r LEFT JOIN rollup u ON r.distributor_id = u.distributor_id
), late AS (
  SELECT c.*, CAST(list_sort(list_filter(generate_series(CAST(DATE '2024-12-31' AS TIMESTAMP) - INTERVAL 30 DAY, CAST(DATE '2024-12-31' AS TIMESTAMP) - INTERVAL 1 DAY, INTERVAL 1 DAY), lambda x: isodow(x) <= 5), 'DESC')[3] AS DATE) AS cutoff,
         CAST(len(list_filter(generate_series(CAST(c.last_file_date AS TIMESTAMP), CAST(DATE '2024-12-31' AS TIMESTAMP), INTERVAL 1 DAY), lambda x: isodow(x) <= 5)) - 1 AS INTEGER) AS days_overdue
  FROM cons c
  WHERE c.last_file_date < CAST(list_sort(list_filter(generate_series(CAST(DATE '2024-12-31' AS TIMESTAMP) - INTERVAL 30 DAY, CAST(DATE '2024-12-31' AS TIMESTAMP) - INTERVAL 1 DAY, INTERVAL 1 DAY), lambda x: isodow(x) <= 5), 'DESC')[3] AS DATE)
  AND NOT EXISTS (SELECT 1 FROM sla_exemptions e WHERE e.distributor_id = c.distributor_id)
), last_ok AS (
  SELECT distributor_id, max(ts) AS last_reminded_ts FROM dispatch_log
  WHERE NOT contains(status, 'erro') AND CAST(ts AS DATE) <= DATE '2024-12-31' GROUP BY distributor_id
)
SELECT l.distributor_id, l.tax_id, l.last_file_date, l.days_overdue, k.last_reminded_ts,
       coalesce(CAST(k.last_reminded_ts AS DATE) >= DATE '2024-12-29', false) AS suppressed
FROM late l LEFT JOIN last_ok k ON k.distributor_id = l.distributor_id
