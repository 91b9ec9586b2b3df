-- Per run, distributors whose every attempt failed, with the latest error.
WITH x AS (
  SELECT *, coalesce(error, CASE WHEN instr(status, ': ') > 0 THEN substr(status, instr(status, ': ') + 2) ELSE status END) AS msg,
         row_number() OVER (PARTITION BY run_id, distributor_id ORDER BY ts DESC, status DESC, coalesce(error, CASE WHEN instr(status, ': ') > 0 THEN substr(status, instr(status, ': ') + 2) ELSE status END) DESC NULLS LAST) AS rn
  FROM dispatch_log WHERE distributor_id <> '???'
)
SELECT run_id, distributor_id, count(*) AS attempts, max(CASE WHEN rn = 1 THEN msg END) AS last_error
FROM x GROUP BY run_id, distributor_id HAVING bool_and(contains(status, 'erro'))
