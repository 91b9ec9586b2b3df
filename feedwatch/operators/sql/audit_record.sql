-- One nested audit record per run.
SELECT run_id, max(ts) AS run_ts,
       CASE WHEN bool_or(status IN ('simulated', 'simulado')) THEN 'dry_run' ELSE 'live' END AS mode,
       count(*) AS total_payloads, count(*) FILTER (WHERE NOT contains(status, 'erro')) AS sent, count(*) FILTER (WHERE contains(status, 'erro')) AS errors,
       list(struct_pack(distributor_id := distributor_id, "to" := "to", cc := cc, subject := subject, status := status, ts := ts)
            ORDER BY ts NULLS FIRST, distributor_id NULLS FIRST, "to" NULLS FIRST, subject NULLS FIRST, status NULLS FIRST, cc NULLS FIRST) AS details
FROM dispatch_log GROUP BY run_id
