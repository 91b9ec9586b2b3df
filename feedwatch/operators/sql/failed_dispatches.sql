-- Failed attempts with their error message.
SELECT run_id, distributor_id, subject, coalesce(error, CASE WHEN instr(status, ': ') > 0 THEN substr(status, instr(status, ': ') + 2) ELSE status END) AS error FROM dispatch_log WHERE contains(status, 'erro')
