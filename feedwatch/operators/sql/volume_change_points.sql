-- The day after the running sum of daily volumes strays furthest from a straight line.
WITH daily AS (
  SELECT distributor_id, file_date, sum(row_count)::HUGEINT AS x FROM feed_deliveries
  WHERE distributor_id IS NOT NULL AND file_date IS NOT NULL GROUP BY ALL HAVING sum(row_count) IS NOT NULL
), placed AS (
  SELECT distributor_id, lead(file_date) OVER w AS changed_on, row_number() OVER w AS k, count(*) OVER (PARTITION BY distributor_id) AS n,
         sum(x) OVER w AS before, sum(x) OVER (PARTITION BY distributor_id) AS total
  FROM daily WINDOW w AS (PARTITION BY distributor_id ORDER BY file_date)
), best AS (
  SELECT * FROM placed WHERE k BETWEEN 20 AND n - 20
  QUALIFY row_number() OVER (PARTITION BY distributor_id ORDER BY abs(n * before - k * total) DESC, k) = 1
), means AS (
  SELECT distributor_id, changed_on, before::DOUBLE / k AS mean_before, (total - before)::DOUBLE / (n - k) AS mean_after FROM best
)
SELECT distributor_id, changed_on,
       CASE WHEN mean_after < mean_before / 1.5 THEN 'down' WHEN mean_after > mean_before * 1.5 THEN 'up' ELSE 'steady' END AS direction,
       mean_before, mean_after
FROM means
