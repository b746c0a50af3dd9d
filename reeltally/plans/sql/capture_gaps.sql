-- Dates strictly inside a video's capture span with no row of it.
WITH spans AS (
    SELECT video_id, min(data_capture_date) AS lo, max(data_capture_date) AS hi
    FROM daily_metrics GROUP BY video_id
), days AS (
    SELECT video_id, CAST(d AS DATE) AS missing_date
    FROM spans, LATERAL generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) AS t(d)
)
SELECT video_id, missing_date FROM days
WHERE (video_id, missing_date) NOT IN (SELECT video_id, data_capture_date FROM daily_metrics)
