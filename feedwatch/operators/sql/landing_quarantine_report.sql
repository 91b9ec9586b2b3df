-- Rejected landing lines per file and reason, with the first offending line.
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
)
SELECT c.file_path, c.reject_reason, count(*) AS lines, min(c.line_no) AS first_line_no,
       arg_min(l.line, l.line_no) AS first_line
FROM checked c JOIN landing_csv_lines l ON l.file_path = c.file_path AND l.line_no = c.line_no
WHERE c.reject_reason IS NOT NULL
GROUP BY c.file_path, c.reject_reason
