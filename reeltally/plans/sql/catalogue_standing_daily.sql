-- Sums of each channel's last known counters on every day, from one row per video and day.
WITH typed AS (
    SELECT * REPLACE (CAST(published_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS published_at) FROM daily_metrics
), daily AS (
    SELECT DISTINCT ON (video_id, data_capture_date) * FROM typed
    ORDER BY data_capture_timestamp_utc DESC, video_title DESC, channel_name DESC, channel_id DESC,
             playlist_id DESC NULLS LAST, playlist_name DESC NULLS LAST, published_at DESC, video_duration_seconds DESC,
             like_count DESC, view_count DESC, comment_count DESC
), days AS (
    SELECT CAST(unnest(generate_series(min(data_capture_date), max(data_capture_date), INTERVAL 1 DAY)) AS DATE) AS day FROM daily
), spans AS (
    SELECT *, lead(data_capture_date) OVER (PARTITION BY video_id ORDER BY data_capture_date) AS until FROM daily
), standing AS (
    SELECT channel_id, day, count(*) AS videos, sum(view_count) AS views, sum(like_count) AS likes, sum(comment_count) AS comments
    FROM days JOIN spans ON day >= data_capture_date AND (until IS NULL OR day < until) GROUP BY channel_id, day
), channels AS (SELECT channel_id, min(data_capture_date) AS first FROM daily GROUP BY channel_id)
SELECT channel_id, day AS as_of_date, CAST(coalesce(videos, 0) AS BIGINT) AS videos, CAST(coalesce(views, 0) AS BIGINT) AS views,
       CAST(coalesce(likes, 0) AS BIGINT) AS likes, CAST(coalesce(comments, 0) AS BIGINT) AS comments
FROM channels JOIN days ON day >= first LEFT JOIN standing USING (channel_id, day)
