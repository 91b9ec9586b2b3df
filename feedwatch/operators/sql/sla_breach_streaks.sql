-- Late weekday runs from 2024-10-01 to 2024-12-31 per roster distributor, with the longest and the open streak.
WITH days AS (
  SELECT CAST(g AS DATE) AS as_of FROM generate_series(TIMESTAMP '2024-10-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) t(g) WHERE isodow(g) <= 5
), rollup AS (
  SELECT y.as_of, d.distributor_id, d.tax_id, max(d.file_date) AS last_file_date
  FROM days y JOIN feed_deliveries d ON d.file_date <= y.as_of
  GROUP BY y.as_of, d.distributor_id, d.tax_id
), cons AS (
  SELECT y.as_of, r.distributor_id, u.tax_id, u.last_file_date
  FROM days y CROSS JOIN distributor_roster r
  LEFT JOIN rollup u ON u.as_of = y.as_of AND u.distributor_id = r.distributor_id
), late AS (
  SELECT c.*, CAST(len(list_filter(generate_series(CAST(c.last_file_date AS TIMESTAMP), CAST(c.as_of AS TIMESTAMP), INTERVAL 1 DAY), lambda x: isodow(x) <= 5)) - 1 AS INTEGER) AS days_overdue FROM cons c
  WHERE c.last_file_date < CAST(list_sort(list_filter(generate_series(CAST(c.as_of AS TIMESTAMP) - INTERVAL 30 DAY, CAST(c.as_of AS TIMESTAMP) - INTERVAL 1 DAY, INTERVAL 1 DAY), lambda x: isodow(x) <= 5), 'DESC')[3] AS DATE)
    AND NOT EXISTS (SELECT 1 FROM sla_exemptions e WHERE e.distributor_id = c.distributor_id)
), ld AS (
  SELECT DISTINCT distributor_id, as_of FROM late
), numbered AS (
  SELECT distributor_id, as_of,
         (SELECT count(*) FROM days y WHERE y.as_of <= ld.as_of) - row_number() OVER (PARTITION BY distributor_id ORDER BY as_of) AS island
  FROM ld
), runs AS (
  SELECT distributor_id, island, count(*) AS len, min(as_of) AS first_day, max(as_of) AS last_day FROM numbered GROUP BY ALL
), per_id AS (
  SELECT distributor_id, sum(len) AS days_late, max(len) AS longest_streak,
         max(CASE WHEN last_day = DATE '2024-12-31' THEN len END) AS current_streak,
         max(CASE WHEN last_day = DATE '2024-12-31' THEN first_day END) AS current_streak_start
  FROM runs GROUP BY distributor_id
)
SELECT i.distributor_id, CAST(coalesce(p.days_late, 0) AS BIGINT) AS days_late,
       CAST(coalesce(p.longest_streak, 0) AS BIGINT) AS longest_streak,
       CAST(coalesce(p.current_streak, 0) AS BIGINT) AS current_streak, p.current_streak_start
FROM (SELECT DISTINCT distributor_id FROM distributor_roster WHERE distributor_id IS NOT NULL) i
LEFT JOIN per_id p ON p.distributor_id = i.distributor_id
