-- The moments when the first, 95 percent and all of a file date's distributors had delivered.
WITH came AS (
  SELECT file_date, distributor_id, min(loaded_at) AS came_at FROM feed_deliveries
  WHERE distributor_id IS NOT NULL AND file_date <= CAST(loaded_at AS DATE) GROUP BY ALL
), dates AS (SELECT file_date, list_sort(list(came_at)) AS times FROM came GROUP BY file_date)
SELECT file_date, len(times) AS distributors, times[1] AS first_at, times[(len(times) * 95 + 99) // 100] AS ready_at, times[-1] AS complete_at
FROM dates
