-- Failed attempts grouped by error message.
SELECT coalesce(error, CASE WHEN instr(status, ': ') > 0 THEN substr(status, instr(status, ': ') + 2) ELSE status END) AS message, count(*) AS failures, count(DISTINCT distributor_id) AS distributors,
       count(DISTINCT run_id) AS runs, min(ts) AS first_ts, max(ts) AS last_ts
FROM dispatch_log WHERE contains(status, 'erro') GROUP BY 1
