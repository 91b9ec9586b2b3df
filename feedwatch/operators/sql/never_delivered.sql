-- Roster ids with no delivery row.
SELECT distributor_id, count(*) AS roster_rows FROM distributor_roster r
WHERE distributor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM feed_deliveries d WHERE d.distributor_id = r.distributor_id)
GROUP BY distributor_id
