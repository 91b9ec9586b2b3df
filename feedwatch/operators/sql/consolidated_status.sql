-- Every roster row with its rollup rows, day-first dates and a never-delivered flag.
WITH rollup AS (
  SELECT distributor_id, tax_id, max(invoice_date) AS last_invoice_date, max(file_date) AS last_file_date,
         CAST(sum(row_count) AS BIGINT) AS total_rows
  FROM feed_deliveries GROUP BY distributor_id, tax_id
)
SELECT r.distributor_id, r.distributor_name, u.tax_id, u.last_invoice_date, u.last_file_date,
       CAST(coalesce(u.total_rows, 0) AS BIGINT) AS total_rows,
       NOT EXISTS (SELECT 1 FROM feed_deliveries d WHERE d.distributor_id = r.distributor_id) AS never_delivered,
       strftime(u.last_invoice_date, '%d/%m/%Y') AS last_invoice_text,
       strftime(u.last_file_date, '%d/%m/%Y') AS last_file_text
FROM distributor_roster r LEFT JOIN rollup u ON r.distributor_id = u.distributor_id
