-- Share of weekday runs from 2024-10-01 to 2024-12-31 on which each distributor was not late.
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
), ids AS (
  SELECT DISTINCT distributor_id FROM distributor_roster WHERE distributor_id IS NOT NULL
), ld AS (SELECT distributor_id, count(DISTINCT as_of) AS days_late FROM late GROUP BY distributor_id)
SELECT i.distributor_id, (SELECT count(*) FROM days) AS days_checked, coalesce(ld.days_late, 0) AS days_late,
       ((SELECT count(*) FROM days) - coalesce(ld.days_late, 0)) / (SELECT count(*) FROM days) AS on_time_rate
FROM ids i LEFT JOIN ld ON ld.distributor_id = i.distributor_id
