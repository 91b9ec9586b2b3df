-- Latest loaded version of every (distributor, file name), with the number of versions.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY distributor_id, file_name
            ORDER BY loaded_at DESC, row_count DESC NULLS LAST, file_date DESC NULLS LAST, invoice_date DESC NULLS LAST,
                     tax_id DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY distributor_id, file_name) AS versions
  FROM feed_deliveries WHERE distributor_id IS NOT NULL AND file_name IS NOT NULL
)
SELECT distributor_id, file_name, tax_id, invoice_date, file_date, row_count, loaded_at, versions FROM r WHERE rn = 1
