-- Delivery rows loaded more than once with identical content.
SELECT distributor_id, tax_id, invoice_date, file_date, row_count, file_name, loaded_at, count(*) AS copies FROM feed_deliveries GROUP BY distributor_id, tax_id, invoice_date, file_date, row_count, file_name, loaded_at HAVING count(*) >= 2
