-- Late lists of 2024 by the files known at 07:00 of each day, replaced where all files give another list.
WITH days AS (
  SELECT CAST(g AS DATE) AS as_of,
         CAST(list_sort(list_filter(generate_series(g - INTERVAL 30 DAY, g - INTERVAL 1 DAY, INTERVAL 1 DAY), lambda x: isodow(x) <= 5), 'DESC')[3] AS DATE) AS cutoff
  FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) t(g) WHERE isodow(g) <= 5
), files AS (
  SELECT distributor_id, tax_id, file_date, min(loaded_at) AS loaded_at FROM feed_deliveries
  WHERE distributor_id IN (SELECT distributor_id FROM distributor_roster) GROUP BY ALL
), latest AS (
  SELECT as_of, cutoff, distributor_id, tax_id, max(file_date) FILTER (loaded_at < as_of + INTERVAL 7 HOUR) AS early, max(file_date) AS final
  FROM days JOIN files ON file_date < as_of GROUP BY ALL
), editions AS (
  SELECT as_of, cutoff, distributor_id, tax_id, false AS republished, early AS last_file_date FROM latest
  UNION ALL SELECT as_of, cutoff, distributor_id, tax_id, true, final FROM latest
), late AS (
  SELECT as_of, distributor_id, tax_id, last_file_date,
         CAST(len(list_filter(generate_series(CAST(last_file_date AS TIMESTAMP), CAST(as_of AS TIMESTAMP), INTERVAL 1 DAY), lambda x: isodow(x) <= 5)) - 1 AS INTEGER) AS days_overdue, republished
  FROM editions n WHERE last_file_date < cutoff
    AND NOT EXISTS (SELECT 1 FROM sla_exemptions e WHERE e.distributor_id = n.distributor_id AND (e.added_on IS NULL OR e.added_on <= n.as_of))
), changed AS (
  SELECT DISTINCT as_of FROM (SELECT as_of FROM late GROUP BY as_of, distributor_id, tax_id, last_file_date HAVING count(*) = 1)
)
SELECT as_of, distributor_id, tax_id, last_file_date, days_overdue, republished FROM late
WHERE republished = (as_of IN (SELECT as_of FROM changed))
