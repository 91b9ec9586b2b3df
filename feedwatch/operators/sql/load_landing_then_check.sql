-- Distributors late before or after the accepted landing lines are loaded.
WITH data AS (
  SELECT file_path, line_no, string_split(line, ',') AS f FROM landing_csv_lines
  WHERE line_no <> 1 AND NOT regexp_full_match(line, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')
), checked AS (
  SELECT *, CASE WHEN len(f) <> 6 THEN 'field_count'
                 WHEN f[1] = '' THEN 'missing_id'
                 WHEN NOT (regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(f[4], '%Y-%m-%d') IS NOT NULL) OR (f[3] <> '' AND NOT (regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(f[3], '%Y-%m-%d') IS NOT NULL)) THEN 'bad_date'
                 WHEN NOT regexp_full_match(f[5], '[0-9]+') OR length(ltrim(f[5], '0')) > 10
                      OR (length(ltrim(f[5], '0')) = 10 AND ltrim(f[5], '0') > '2147483647') THEN 'bad_row_count' END AS reject_reason
  FROM data
), landed AS (
  SELECT f[1] AS distributor_id, CAST(f[4] AS DATE) AS file_date FROM checked WHERE reject_reason IS NULL
), status AS (
  SELECT r.distributor_id, (SELECT count(*) FROM landed l WHERE l.distributor_id = r.distributor_id) AS landed_rows,
         (SELECT max(file_date) FROM feed_deliveries d WHERE d.distributor_id = r.distributor_id) AS before,
         (SELECT max(file_date) FROM (SELECT distributor_id, file_date FROM feed_deliveries UNION ALL SELECT * FROM landed) d
          WHERE d.distributor_id = r.distributor_id) AS after
  FROM (SELECT DISTINCT distributor_id FROM distributor_roster) r
  WHERE r.distributor_id IS NOT NULL AND r.distributor_id NOT IN (SELECT distributor_id FROM sla_exemptions WHERE distributor_id IS NOT NULL)
)
SELECT distributor_id, CASE WHEN after >= DATE '2024-12-26' THEN 'cleared' WHEN before < DATE '2024-12-26' THEN 'still' ELSE 'new' END AS change,
       landed_rows, before AS last_file_before, after AS last_file_after,
       CASE WHEN after < DATE '2024-12-26' THEN CAST(len(list_filter(generate_series(CAST(after AS TIMESTAMP), TIMESTAMP '2024-12-31', INTERVAL 1 DAY), lambda x: isodow(x) <= 5)) - 1 AS INTEGER) END AS days_overdue_after
FROM status WHERE before < DATE '2024-12-26' OR after < DATE '2024-12-26'
