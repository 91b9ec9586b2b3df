-- Test-mode reminder payloads of the late rows of 2024-12-31.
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
), cleaned AS (
  SELECT *, CASE WHEN regexp_replace(contact_email, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') IN ('0', 'nan', 'None', '') THEN NULL ELSE regexp_replace(contact_email, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS contact, CASE WHEN regexp_replace(internal_email, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') IN ('0', 'nan', 'None', '') THEN NULL ELSE regexp_replace(internal_email, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS internal, CASE WHEN regexp_replace(extra_email, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') IN ('0', 'nan', 'None', '') THEN NULL ELSE regexp_replace(extra_email, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS extra
  FROM late
), routed AS (
  SELECT *, coalesce(contact, internal) AS route_to,
         CASE WHEN extra IS NULL THEN base_cc WHEN base_cc = '' THEN extra ELSE base_cc || ';' || extra END AS route_cc
  FROM (SELECT *, CASE WHEN contact IS NOT NULL THEN coalesce(internal, '') ELSE '' END AS base_cc FROM cleaned)
)
SELECT 'feed.check@example.com' AS "to", '' AS cc,
       'Sales feed overdue: ' || coalesce(distributor_name, distributor_id) AS subject,
       'Feed check: ' || coalesce(distributor_name, distributor_id) || chr(10)
       || 'Newest file on record: ' || strftime(last_file_date, '%d/%m/%Y') || chr(10)
       || 'Days to upload: ' || strftime(last_file_date + INTERVAL 1 DAY, '%d/%m/%Y') || ' to 31/12/2024' || chr(10) || chr(10)
       || 'The check runs every business day and closes this notice by itself once the files are in.' || chr(10)
       || 'Answer this message if a file cannot be produced.' AS body,
       'high' AS importance,
       struct_pack(distributor_id := distributor_id, original_to := route_to, original_cc := route_cc,
                   mode := 'test', days_overdue := days_overdue) AS meta
FROM routed
