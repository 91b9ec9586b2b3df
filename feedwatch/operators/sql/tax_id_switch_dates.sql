-- Tax id date ranges of distributors with two or more tax ids, and whether they overlap.
WITH p AS (
  SELECT distributor_id, tax_id, min(file_date) AS first_file_date, max(file_date) AS last_file_date, count(*) AS files
  FROM feed_deliveries WHERE distributor_id IS NOT NULL AND tax_id IS NOT NULL GROUP BY distributor_id, tax_id
), o AS (
  SELECT p.*, count(*) OVER (PARTITION BY distributor_id) AS n,
         EXISTS (SELECT 1 FROM p q WHERE q.distributor_id = p.distributor_id AND q.tax_id <> p.tax_id
                 AND (q.first_file_date < p.first_file_date
                      OR (q.first_file_date IS NOT DISTINCT FROM p.first_file_date AND q.tax_id < p.tax_id)
                      OR (p.first_file_date IS NULL AND q.first_file_date IS NOT NULL))
                 AND p.first_file_date <= q.last_file_date) AS has_overlap
  FROM p
)
SELECT distributor_id, tax_id, first_file_date, last_file_date, files,
       CASE WHEN bool_or(has_overlap) OVER (PARTITION BY distributor_id) THEN 'mixed' ELSE 'switch' END AS pattern
FROM o WHERE n >= 2
