-- Deliveries aged <= 2 and > 3 calendar days on 2024-12-31.
SELECT count(*) FILTER (WHERE date_diff('day', file_date, DATE '2024-12-31') <= 2) AS recent,
       count(*) FILTER (WHERE date_diff('day', file_date, DATE '2024-12-31') > 3) AS old
FROM feed_deliveries
