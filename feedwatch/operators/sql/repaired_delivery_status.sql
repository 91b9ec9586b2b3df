-- Every roster distributor by the repaired log, beside the verdict by the log as it is.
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
), fixed AS (
  SELECT * REPLACE (regexp_replace(distributor_id, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS distributor_id),
         coalesce(file_date > CAST(loaded_at AS DATE), false) AS ahead FROM feed_deliveries
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY distributor_id, file_name
            ORDER BY loaded_at DESC, row_count DESC NULLS LAST, file_date DESC NULLS LAST, invoice_date DESC NULLS LAST,
                     tax_id DESC NULLS LAST) AS rn
  FROM fixed WHERE NOT ahead AND file_name IS NOT NULL
), repaired AS (
  SELECT distributor_id, file_date, row_count FROM ranked WHERE rn = 1
  UNION ALL SELECT distributor_id, file_date, row_count FROM (SELECT DISTINCT * FROM fixed WHERE NOT ahead AND file_name IS NULL)
), totals AS (
  SELECT distributor_id, max(file_date) AS last_file_date, CAST(coalesce(sum(row_count), 0) AS BIGINT) AS total_rows FROM repaired GROUP BY ALL
), aside AS (SELECT distributor_id, count(*) AS n FROM fixed WHERE ahead GROUP BY ALL)
SELECT r.distributor_id, t.last_file_date, coalesce(t.total_rows, 0) AS total_rows, coalesce(a.n, 0) AS set_aside,
       coalesce(t.last_file_date < DATE '2024-12-26', false)
         AND NOT EXISTS (SELECT 1 FROM sla_exemptions e WHERE e.distributor_id = r.distributor_id) AS late,
       EXISTS (SELECT 1 FROM late l WHERE l.distributor_id = r.distributor_id) AS late_as_logged
FROM (SELECT DISTINCT distributor_id FROM distributor_roster WHERE distributor_id IS NOT NULL) r
LEFT JOIN totals t ON t.distributor_id = r.distributor_id LEFT JOIN aside a ON a.distributor_id = r.distributor_id
