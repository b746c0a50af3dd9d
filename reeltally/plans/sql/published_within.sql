-- Rows published in the 28 days before the latest refresh run's clock.
WITH typed AS (
    SELECT video_id, video_title, channel_name, channel_id, playlist_id, playlist_name,
           CAST(published_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS published_at,
           video_duration_seconds, like_count, view_count, comment_count,
           data_capture_date, data_capture_timestamp_utc
    FROM daily_metrics
),
run AS (SELECT started_at FROM fetch_runs WHERE job = 'refresh' ORDER BY started_at DESC, run_id DESC LIMIT 1)
SELECT * FROM typed WHERE published_at >= (SELECT started_at FROM run) - INTERVAL 28 DAY
