-- Round trip: the audit entries read back unchanged.
SELECT run_id, distributor_id, "to", cc, subject, status, error, ts FROM dispatch_log
