-- Every logged attempt labelled OK or ERROR.
SELECT run_id, distributor_id, subject, "to", CASE WHEN cc <> '' THEN cc END AS cc_shown, status,
       CASE WHEN contains(status, 'erro') THEN 'ERROR' ELSE 'OK' END AS outcome FROM dispatch_log
