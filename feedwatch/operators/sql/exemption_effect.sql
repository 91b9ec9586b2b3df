-- Exempt distributors that would be late on 2024-12-31, with the latest exemption reason.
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
), reasons AS (
  SELECT distributor_id, reason,
         row_number() OVER (PARTITION BY distributor_id ORDER BY added_on DESC NULLS LAST, reason DESC NULLS LAST) AS rn
  FROM sla_exemptions WHERE distributor_id IS NOT NULL
)
SELECT l.distributor_id, l.tax_id, l.last_file_date, l.days_overdue, x.reason
FROM late l JOIN reasons x ON x.distributor_id = l.distributor_id AND x.rn = 1
