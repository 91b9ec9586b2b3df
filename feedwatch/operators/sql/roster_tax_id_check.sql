-- Presence, format and agreement of each roster row's tax id.
SELECT r.distributor_id, r.roster_tax_id,
  CASE WHEN r.roster_tax_id IS NULL THEN 'missing'
       WHEN NOT regexp_full_match(r.roster_tax_id, '[0-9]{14}') THEN 'bad_format'
       WHEN NOT EXISTS (SELECT 1 FROM feed_deliveries d WHERE d.distributor_id = r.distributor_id AND d.tax_id IS NOT NULL) THEN 'not_delivered'
       WHEN NOT EXISTS (SELECT 1 FROM feed_deliveries d WHERE d.distributor_id = r.distributor_id AND d.tax_id = r.roster_tax_id) THEN 'unmatched'
       ELSE 'ok' END AS status
FROM distributor_roster r
