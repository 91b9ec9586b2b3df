-- Rollup rows numbered from the stalest latest file.
WITH rollup AS (
  SELECT d.distributor_id, d.tax_id, max(d.invoice_date) AS last_invoice_date, max(d.file_date) AS last_file_date,
         CAST(sum(d.row_count) AS BIGINT) AS total_rows
  FROM feed_deliveries d
  WHERE d.distributor_id IN (SELECT distributor_id FROM distributor_roster)
  GROUP BY d.distributor_id, d.tax_id
)
SELECT row_number() OVER (ORDER BY last_file_date NULLS FIRST, distributor_id NULLS FIRST, tax_id NULLS FIRST) AS position, * FROM rollup
