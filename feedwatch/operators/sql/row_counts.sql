-- Rows at each stage of the 2024-12-31 check.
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
), r2 AS (
  SELECT distributor_id, tax_id FROM feed_deliveries
  WHERE distributor_id IN (SELECT distributor_id FROM distributor_roster) GROUP BY distributor_id, tax_id
)
SELECT 'roster' AS stage, (SELECT count(*) FROM distributor_roster) AS rows
UNION ALL SELECT 'deliveries', (SELECT count(*) FROM feed_deliveries)
UNION ALL SELECT 'rollup', (SELECT count(*) FROM r2)
UNION ALL SELECT 'consolidated', (SELECT count(*) FROM cons)
UNION ALL SELECT 'late', (SELECT count(*) FROM late)
UNION ALL SELECT 'payloads', (SELECT count(*) FROM late)
