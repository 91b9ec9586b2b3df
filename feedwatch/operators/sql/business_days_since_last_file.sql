-- Business days from each rollup row's latest file to 2024-12-31.
WITH rollup AS (
  SELECT d.distributor_id, d.tax_id, max(d.invoice_date) AS last_invoice_date, max(d.file_date) AS last_file_date,
         CAST(sum(d.row_count) AS BIGINT) AS total_rows
  FROM feed_deliveries d
  WHERE d.distributor_id IN (SELECT distributor_id FROM distributor_roster)
  GROUP BY d.distributor_id, d.tax_id
)
SELECT distributor_id, tax_id, last_file_date, CAST(len(list_filter(generate_series(CAST(last_file_date AS TIMESTAMP), CAST(DATE '2024-12-31' AS TIMESTAMP), INTERVAL 1 DAY), lambda x: isodow(x) <= 5)) - 1 AS INTEGER) AS business_days FROM rollup
