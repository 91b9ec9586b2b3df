-- Files and rows per distributor, branch and file date for branch-suffixed file names.
SELECT distributor_id, regexp_extract(file_name, '_[0-9]{8}_([^_./]+)[.][A-Za-z]+$', 1) AS branch, file_date,
       count(*) AS files, CAST(sum(row_count) AS BIGINT) AS total_rows
FROM feed_deliveries
WHERE distributor_id IS NOT NULL AND file_date IS NOT NULL
  AND regexp_extract(file_name, '_[0-9]{8}_([^_./]+)[.][A-Za-z]+$', 1) <> ''
GROUP BY ALL
