-- Per landing file: header check and line counts.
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
), per_file AS (
  SELECT file_path, count(*) FILTER (WHERE reject_reason IS NULL) AS accepted, count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected
  FROM checked GROUP BY file_path
)
SELECT l.file_path,
       coalesce(bool_or(l.line_no = 1 AND regexp_replace(l.line, '^\x{FEFF}', '') = 'distributor_id,tax_id,invoice_date,file_date,row_count,file_name'), false) AS header_ok,
       count(*) AS lines,
       count(*) FILTER (WHERE l.line_no <> 1 AND regexp_full_match(l.line, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blank,
       coalesce(max(p.accepted), 0) AS accepted, coalesce(max(p.rejected), 0) AS rejected
FROM landing_csv_lines l LEFT JOIN per_file p ON p.file_path = l.file_path
GROUP BY l.file_path
