-- The delivery rollup over the files dated within each period.
WITH periods("from", "to") AS (
  VALUES (DATE '2024-02-29', DATE '2024-02-29'), (DATE '2023-11-17', DATE '2024-09-04'), (DATE '2024-10-01', DATE '2024-12-31'), (DATE '2023-01-01', DATE '2044-12-31')
)
SELECT "from", "to", distributor_id, tax_id, count(*) AS files, max(invoice_date) AS last_invoice_date, max(file_date) AS last_file_date,
       CAST(sum(row_count) AS BIGINT) AS total_rows
FROM periods JOIN feed_deliveries ON file_date BETWEEN "from" AND "to"
WHERE distributor_id IN (SELECT distributor_id FROM distributor_roster) GROUP BY ALL
