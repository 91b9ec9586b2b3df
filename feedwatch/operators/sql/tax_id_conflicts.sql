-- Distributors that delivered under two or more tax ids.
WITH p AS (
  SELECT distributor_id, tax_id, max(file_date) AS last_file_date FROM feed_deliveries
  WHERE distributor_id IS NOT NULL AND tax_id IS NOT NULL GROUP BY distributor_id, tax_id
)
SELECT distributor_id, count(*) AS n_tax_ids, list(tax_id ORDER BY tax_id) AS tax_ids,
       list(last_file_date ORDER BY tax_id) AS last_file_dates
FROM p GROUP BY distributor_id HAVING count(*) >= 2
