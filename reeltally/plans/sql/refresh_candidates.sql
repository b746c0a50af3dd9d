-- Videos due for refresh with the playlist of their latest recent row.
WITH typed AS (
    SELECT video_id, video_title, channel_name, channel_id, playlist_id, playlist_name,
           CAST(published_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS published_at,
           video_duration_seconds, like_count, view_count, comment_count,
           data_capture_date, data_capture_timestamp_utc
    FROM daily_metrics
),
run AS (SELECT started_at FROM fetch_runs WHERE job = 'refresh' ORDER BY started_at DESC, run_id DESC LIMIT 1),
recent AS (SELECT * FROM typed WHERE published_at >= (SELECT started_at FROM run) - INTERVAL 28 DAY)
SELECT video_id, playlist_id, playlist_name FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY data_capture_timestamp_utc DESC NULLS LAST, video_id DESC NULLS LAST,
                 video_title DESC NULLS LAST, channel_name DESC NULLS LAST, channel_id DESC NULLS LAST,
                 playlist_id DESC NULLS LAST, playlist_name DESC NULLS LAST, published_at DESC NULLS LAST,
                 video_duration_seconds DESC NULLS LAST, like_count DESC NULLS LAST,
                 view_count DESC NULLS LAST, comment_count DESC NULLS LAST, data_capture_date DESC NULLS LAST) AS rn FROM recent)
WHERE rn = 1
