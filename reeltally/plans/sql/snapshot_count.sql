-- Rows, distinct keys, videos and capture dates of the snapshot table.
SELECT count(*) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT video_id, data_capture_date FROM daily_metrics)) AS distinct_keys,
       count(DISTINCT video_id) AS videos,
       count(DISTINCT data_capture_date) AS capture_dates
FROM daily_metrics
