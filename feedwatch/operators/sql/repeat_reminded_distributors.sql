-- Distributors reminded successfully in at least 3 runs of December 2024.
SELECT distributor_id, count(DISTINCT run_id) FILTER (WHERE NOT contains(status, 'erro')) AS runs, count(*) AS attempts,
       min(ts) FILTER (WHERE NOT contains(status, 'erro')) AS first_ts, max(ts) FILTER (WHERE NOT contains(status, 'erro')) AS last_ts
FROM dispatch_log
WHERE distributor_id <> '???' AND CAST(ts AS DATE) BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
GROUP BY distributor_id HAVING count(DISTINCT run_id) FILTER (WHERE NOT contains(status, 'erro')) >= 3
