-- Attempts, sends and failures per run.
SELECT run_id, count(*) AS total, count(*) FILTER (WHERE NOT contains(status, 'erro')) AS sent, count(*) FILTER (WHERE contains(status, 'erro')) AS errors FROM dispatch_log GROUP BY run_id
