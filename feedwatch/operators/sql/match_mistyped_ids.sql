-- The nearest roster ids of each unknown delivered id, at most two edits away.
WITH known AS (SELECT DISTINCT distributor_id AS roster_id FROM distributor_roster WHERE distributor_id IS NOT NULL
), unknown AS (
  SELECT distributor_id AS unknown_id, count(*) AS files FROM feed_deliveries
  WHERE distributor_id IS NOT NULL AND distributor_id NOT IN (SELECT roster_id FROM known) GROUP BY ALL
), near AS (
  SELECT unknown_id, roster_id, CAST(levenshtein(unknown_id, roster_id) AS INTEGER) AS distance FROM unknown, known
  WHERE levenshtein(unknown_id, roster_id) <= 2 QUALIFY distance = min(distance) OVER (PARTITION BY unknown_id)
), taxes AS (
  SELECT distributor_id, tax_id FROM feed_deliveries WHERE tax_id IS NOT NULL
  UNION SELECT distributor_id, roster_tax_id FROM distributor_roster WHERE roster_tax_id IS NOT NULL
)
SELECT unknown_id, roster_id, distance, files, CASE WHEN roster_id IS NOT NULL THEN EXISTS (
         SELECT 1 FROM taxes a JOIN taxes b USING (tax_id) WHERE a.distributor_id = unknown_id AND b.distributor_id = roster_id) END AS same_tax_id
FROM unknown LEFT JOIN near USING (unknown_id)
