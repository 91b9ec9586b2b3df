-- Summary row of the 2024-12-31 run: late set, test-mode payloads and a dry run.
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
), pay AS (
  SELECT 'Sales feed overdue: ' || coalesce(distributor_name, distributor_id) AS subject FROM late
)
SELECT 'run-20241231-0700' AS run_id, DATE '2024-12-31' AS as_of,
       (SELECT count(*) FROM cons) AS monitored, (SELECT count(*) FROM cons) - (SELECT count(*) FROM late) AS on_time,
       (SELECT count(*) FROM late) AS late, (SELECT count(DISTINCT distributor_id) FROM sla_exemptions) AS exemptions_listed,
       (SELECT count(*) FROM pay) AS total_payloads,
       (SELECT count(*) FROM pay WHERE subject IS NOT NULL) AS sent,
       (SELECT count(*) FROM pay WHERE subject IS NULL) AS errors,
       'test' AS mode
