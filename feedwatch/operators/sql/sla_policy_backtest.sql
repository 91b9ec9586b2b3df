-- Late distributors of the last quarter of 2024 under ten settings, each business day looked up in a calendar.
WITH calendar AS (
  SELECT h.holidays, CAST(g AS DATE) AS d, row_number() OVER (PARTITION BY h.holidays ORDER BY g) AS n
  FROM generate_series(TIMESTAMP '2024-08-01', TIMESTAMP '2025-02-01', INTERVAL 1 DAY) t(g), (VALUES (false), (true)) h(holidays)
  WHERE isodow(g) <= 5 AND NOT (h.holidays AND CAST(g AS DATE) IN (DATE '2024-11-15', DATE '2024-11-20', DATE '2024-12-25'))
), runs AS (
  SELECT CAST(s AS INTEGER) AS sla_days, a.holidays, a.d AS as_of, b.d AS cutoff, c.d AS next_day
  FROM range(1, 6) r(s), calendar a JOIN calendar b ON a.holidays = b.holidays JOIN calendar c ON a.holidays = c.holidays
  WHERE b.n = a.n - s AND c.n = a.n + 1 AND a.d BETWEEN DATE '2024-10-01' AND DATE '2024-12-31'
), files AS (
  SELECT DISTINCT distributor_id, file_date FROM feed_deliveries
  WHERE file_date IS NOT NULL AND distributor_id IN (SELECT distributor_id FROM distributor_roster)
), latest AS (
  SELECT as_of, distributor_id, max(file_date) AS latest FROM (SELECT DISTINCT as_of FROM runs) JOIN files ON file_date <= as_of GROUP BY ALL
), late AS (
  SELECT r.*, l.distributor_id, EXISTS (SELECT 1 FROM files f WHERE f.distributor_id = l.distributor_id AND f.file_date = r.next_day) AS came
  FROM runs r JOIN latest l ON l.as_of = r.as_of AND latest < cutoff
  WHERE NOT EXISTS (SELECT 1 FROM sla_exemptions e WHERE e.distributor_id = l.distributor_id AND (e.added_on IS NULL OR e.added_on <= r.as_of))
)
SELECT sla_days, holidays, count(DISTINCT r.as_of) AS runs, count(l.distributor_id) AS late, count(DISTINCT l.distributor_id) AS distributors,
       count(*) FILTER (came) AS came_next_day
FROM runs r LEFT JOIN late l USING (sla_days, holidays, as_of) GROUP BY ALL
