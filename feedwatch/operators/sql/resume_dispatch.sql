-- Entries of the payloads run-20241231-0700 has not logged yet, dry run at 09:00.
WITH o AS (
  SELECT *, coalesce(meta.distributor_id, '???') AS _id,
         row_number() OVER (PARTITION BY coalesce(meta.distributor_id, '???'), "to", subject
                            ORDER BY cc NULLS FIRST, body NULLS FIRST, importance NULLS FIRST, meta.original_to NULLS FIRST,
                                     meta.original_cc NULLS FIRST, meta.mode NULLS FIRST, meta.days_overdue NULLS FIRST) AS rk
  FROM outbox_payloads
), logged AS (
  SELECT distributor_id, "to", subject, count(*) AS j FROM dispatch_log WHERE run_id = 'run-20241231-0700'
  GROUP BY distributor_id, "to", subject
), pending AS (
  SELECT o.* FROM o LEFT JOIN logged l
    ON o._id IS NOT DISTINCT FROM l.distributor_id AND o."to" IS NOT DISTINCT FROM l."to"
   AND o.subject IS NOT DISTINCT FROM l.subject
  WHERE o.rk > coalesce(l.j, 0)
), e AS (
  SELECT coalesce(meta.distributor_id, '???') AS distributor_id, "to", coalesce(cc, '') AS cc, subject,
         CASE WHEN "to" IS NULL OR regexp_replace("to", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '' THEN 'missing recipient'
              WHEN subject IS NULL THEN 'missing subject' END AS error
  FROM pending
)
SELECT 'run-20241231-0700' AS run_id, distributor_id, "to", cc, subject,
       CASE WHEN error IS NULL THEN 'simulated' ELSE 'error: ' || error END AS status, error,
       TIMESTAMP '2024-12-31 09:00:00' AS ts
FROM e
