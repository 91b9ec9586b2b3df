-- Kaplan-Meier estimate of a file within n business days, per mean wait in tenths of a day.
WITH days AS (
  SELECT distributor_id, file_date FROM feed_deliveries
  WHERE file_date <= DATE '2024-12-31' AND distributor_id IN (SELECT distributor_id FROM distributor_roster) GROUP BY ALL
), calendar AS (
  SELECT CAST(g AS DATE) AS d, count(*) FILTER (isodow(g) <= 5) OVER (ORDER BY g) AS weekdays
  FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) t(g)
), waits AS (
  SELECT distributor_id, coalesce(lead(weekdays) OVER w, (SELECT max(weekdays) FROM calendar)) - weekdays AS n, lead(weekdays) OVER w IS NOT NULL AS ended
  FROM days JOIN calendar ON d = file_date WINDOW w AS (PARTITION BY distributor_id ORDER BY file_date)
), cadences AS (
  SELECT distributor_id, CAST(sum(n) * 10 // count(*) AS INTEGER) AS cadence FROM waits WHERE ended GROUP BY ALL
), grouped AS (SELECT cadence, n, ended FROM waits JOIN cadences USING (distributor_id)
), lengths AS (
  SELECT cadence, n, count(*) FILTER (ended) AS files, count(*) AS waits FROM grouped GROUP BY ALL
), risks AS (SELECT *, CAST(sum(waits) OVER (PARTITION BY cadence ORDER BY n DESC) AS BIGINT) AS at_risk FROM lengths)
SELECT cadence, CAST(n AS INTEGER) AS n, at_risk, files,
       1 - product(1 - files / at_risk) OVER (PARTITION BY cadence ORDER BY n) AS chance
FROM risks WHERE files > 0
