-- Each delivery with its calendar status on 2024-12-31 (3 days).
SELECT distributor_id, tax_id, invoice_date, file_date, row_count, file_name,
       CASE WHEN file_date >= DATE '2024-12-28' THEN 'on_time' ELSE 'late' END AS status
FROM feed_deliveries ORDER BY file_date NULLS FIRST
