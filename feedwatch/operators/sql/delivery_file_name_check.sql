-- Each delivered file name against '<base_code>_<yyyyMMdd>.csv'.
WITH c AS (SELECT DISTINCT distributor_id, base_code FROM distributor_roster WHERE distributor_id IS NOT NULL)
SELECT d.distributor_id, d.file_date, d.file_name, c.base_code || '_' || strftime(d.file_date, '%Y%m%d') || '.csv' AS expected_name,
  CASE WHEN d.file_name IS NULL OR d.file_date IS NULL OR c.base_code IS NULL THEN 'missing'
       WHEN string_split(d.file_name, '/')[-1] = c.base_code || '_' || strftime(d.file_date, '%Y%m%d') || '.csv' THEN 'match'
       WHEN lower(string_split(d.file_name, '/')[-1]) = lower(c.base_code || '_' || strftime(d.file_date, '%Y%m%d') || '.csv') THEN 'case_only'
       WHEN starts_with(string_split(d.file_name, '/')[-1], c.base_code || '_' || strftime(d.file_date, '%Y%m%d') || '_') THEN 'prefix'
       ELSE 'other' END AS "check"
FROM feed_deliveries d JOIN c ON c.distributor_id = d.distributor_id
