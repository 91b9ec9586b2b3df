-- Gaps between consecutive delivery dates skipping at least 3 business days.
WITH d AS (SELECT DISTINCT distributor_id, file_date FROM feed_deliveries WHERE distributor_id IS NOT NULL AND file_date IS NOT NULL),
p AS (SELECT distributor_id, file_date AS gap_start, lead(file_date) OVER (PARTITION BY distributor_id ORDER BY file_date) AS gap_end FROM d),
g AS (SELECT *, CAST(len(list_filter(generate_series(CAST(gap_start + INTERVAL 1 DAY AS TIMESTAMP), CAST(gap_end - INTERVAL 1 DAY AS TIMESTAMP), INTERVAL 1 DAY), lambda x: isodow(x) <= 5)) AS INTEGER) AS missing_business_days FROM p WHERE gap_end IS NOT NULL)
SELECT * FROM g WHERE missing_business_days >= 3
