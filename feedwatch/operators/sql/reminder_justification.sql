-- Each real reminder joined with every file known when it was sent.
WITH reminders AS (
  SELECT run_id, distributor_id, min(ts) AS sent_at, CAST(min(ts) AS DATE) AS day FROM dispatch_log
  WHERE status IN ('sent', 'enviado') AND distributor_id <> '???' AND "to" IS DISTINCT FROM 'feed.check@example.com'
  GROUP BY ALL
), cutoffs AS (
  SELECT day, CAST(list_sort(list_filter(generate_series(CAST(day AS TIMESTAMP) - INTERVAL 30 DAY, CAST(day AS TIMESTAMP) - INTERVAL 1 DAY, INTERVAL 1 DAY), lambda x: isodow(x) <= 5), 'DESC')[3] AS DATE) AS cutoff
  FROM (SELECT DISTINCT day FROM reminders)
), by_tax_id AS (
  SELECT r.run_id, r.distributor_id, d.tax_id, max(d.file_date) AS last
  FROM reminders r JOIN feed_deliveries d ON d.distributor_id = r.distributor_id AND d.loaded_at < r.sent_at AND d.file_date <= r.day
  GROUP BY ALL
), known AS (
  SELECT run_id, distributor_id, max(last) AS last_known_file, min(last) AS oldest FROM by_tax_id GROUP BY ALL
)
SELECT r.run_id, r.distributor_id, r.sent_at, k.last_known_file, c.cutoff,
       CASE WHEN EXISTS (SELECT 1 FROM sla_exemptions e WHERE e.distributor_id = r.distributor_id AND coalesce(e.added_on <= r.day, true)) THEN 'exempt'
            WHEN k.last_known_file IS NULL THEN 'never_delivered' WHEN k.last_known_file < c.cutoff THEN 'justified'
            WHEN k.oldest < c.cutoff THEN 'old_tax_id' ELSE 'on_time' END AS verdict
FROM reminders r JOIN cutoffs c USING (day) LEFT JOIN known k ON k.run_id = r.run_id AND k.distributor_id = r.distributor_id
