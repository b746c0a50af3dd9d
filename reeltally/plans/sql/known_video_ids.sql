-- Distinct stored videos with their row count and capture span.
SELECT video_id, count(*) AS rows, min(data_capture_date) AS first_capture_date,
       max(data_capture_date) AS last_capture_date
FROM daily_metrics GROUP BY video_id
