-- Typed rows of every landing data line, accepted or rejected with a reason.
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
SELECT file_path, line_no, reject_reason IS NULL AS accepted, reject_reason,
       CASE WHEN reject_reason IS NULL THEN f[1] END AS distributor_id,
       CASE WHEN reject_reason IS NULL THEN nullif(f[2], '') END AS tax_id,
       CASE WHEN reject_reason IS NULL AND f[3] <> '' THEN CAST(f[3] AS DATE) END AS invoice_date,
       CASE WHEN reject_reason IS NULL THEN CAST(f[4] AS DATE) END AS file_date,
       CASE WHEN reject_reason IS NULL THEN CAST(f[5] AS INTEGER) END AS row_count,
       CASE WHEN reject_reason IS NULL THEN nullif(f[6], '') END AS file_name
FROM checked
