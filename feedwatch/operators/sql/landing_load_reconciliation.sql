-- Per landing file, accepted lines loaded, loaded with another row count, or not loaded.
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
), acc AS (
  SELECT file_path, line_no, f[1] AS distributor_id, nullif(f[6], '') AS file_name, CAST(f[4] AS DATE) AS file_date,
         CAST(f[5] AS INTEGER) AS row_count
  FROM checked WHERE reject_reason IS NULL
), s AS (
  SELECT a.*,
    CASE WHEN EXISTS (SELECT 1 FROM feed_deliveries d WHERE d.distributor_id = a.distributor_id AND d.file_name = a.file_name
                        AND d.file_date = a.file_date AND d.row_count = a.row_count) THEN 'loaded'
         WHEN EXISTS (SELECT 1 FROM feed_deliveries d WHERE d.distributor_id = a.distributor_id AND d.file_name = a.file_name
                        AND d.file_date = a.file_date) THEN 'count_differs'
         ELSE 'not_loaded' END AS status
  FROM acc a
)
SELECT file_path, count(*) AS accepted, count(*) FILTER (WHERE status = 'loaded') AS loaded,
       count(*) FILTER (WHERE status = 'count_differs') AS count_differs,
       count(*) FILTER (WHERE status = 'not_loaded') AS not_loaded
FROM s GROUP BY file_path
