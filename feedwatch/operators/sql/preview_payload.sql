-- The first waiting payload, metadata removed.
SELECT "to", cc, subject, body, importance FROM outbox_payloads
ORDER BY meta.distributor_id ASC NULLS LAST, "to" ASC NULLS LAST, subject ASC NULLS LAST, body ASC NULLS LAST,
         cc ASC NULLS LAST, importance ASC NULLS LAST
LIMIT 1
