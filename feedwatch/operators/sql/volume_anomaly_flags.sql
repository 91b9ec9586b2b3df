-- Files more than 5x below or above their distributor's lower median volume.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY distributor_id ORDER BY row_count) AS rn,
         count(*) OVER (PARTITION BY distributor_id) AS n
  FROM feed_deliveries WHERE distributor_id IS NOT NULL AND row_count IS NOT NULL
), med AS (SELECT distributor_id, max(row_count) FILTER (WHERE rn = CAST(ceil(n / 2.0) AS BIGINT)) AS median_rows FROM r GROUP BY distributor_id)
SELECT r.distributor_id, r.file_date, r.file_name, r.row_count, m.median_rows,
       CASE WHEN CAST(r.row_count AS BIGINT) * 5 < m.median_rows THEN 'low' ELSE 'high' END AS flag
FROM r JOIN med m ON m.distributor_id = r.distributor_id
WHERE CAST(r.row_count AS BIGINT) * 5 < m.median_rows OR r.row_count > CAST(m.median_rows AS BIGINT) * 5
