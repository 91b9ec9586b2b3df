-- Dry-run entries of every waiting payload.
WITH e AS (
  SELECT coalesce(meta.distributor_id, '???') AS distributor_id, "to", coalesce(cc, '') AS cc, subject,
         CASE WHEN "to" IS NULL OR regexp_replace("to", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '' THEN 'missing recipient'
              WHEN subject IS NULL THEN 'missing subject' END AS error
  FROM outbox_payloads
)
SELECT 'run-20241231-0700' AS run_id, distributor_id, "to", cc, subject,
       CASE WHEN error IS NULL THEN 'simulated' ELSE 'error: ' || error END AS status, error,
       TIMESTAMP '2024-12-31 07:00:00' AS ts
FROM e
