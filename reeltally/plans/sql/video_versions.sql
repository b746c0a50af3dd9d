-- Unbroken series of captures with equal descriptive data.
WITH typed AS (
    SELECT * REPLACE (CAST(published_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS published_at) FROM daily_metrics
), daily AS (
    SELECT DISTINCT ON (video_id, data_capture_date) * FROM typed
    ORDER BY data_capture_timestamp_utc DESC, video_title DESC, channel_name DESC, channel_id DESC,
             playlist_id DESC NULLS LAST, playlist_name DESC NULLS LAST, published_at DESC, video_duration_seconds DESC,
             like_count DESC, view_count DESC, comment_count DESC
), marked AS (
    SELECT *, row_number() OVER w AS n, (lag(data_capture_date) OVER w IS NULL
              OR video_title IS DISTINCT FROM lag(video_title) OVER w OR channel_id IS DISTINCT FROM lag(channel_id) OVER w
              OR channel_name IS DISTINCT FROM lag(channel_name) OVER w OR playlist_id IS DISTINCT FROM lag(playlist_id) OVER w
              OR playlist_name IS DISTINCT FROM lag(playlist_name) OVER w
              OR video_duration_seconds IS DISTINCT FROM lag(video_duration_seconds) OVER w) AS changed
    FROM daily WINDOW w AS (PARTITION BY video_id ORDER BY data_capture_date)
), numbered AS (
    SELECT *, sum(CAST(changed AS INT)) OVER (PARTITION BY video_id ORDER BY data_capture_date) AS version FROM marked
), versions AS (
    SELECT video_id, version, min(data_capture_date) AS valid_from, any_value(video_title) AS video_title,
           any_value(channel_id) AS channel_id, any_value(channel_name) AS channel_name, any_value(playlist_id) AS playlist_id,
           any_value(playlist_name) AS playlist_name, any_value(video_duration_seconds) AS video_duration_seconds, count(*) AS captures
    FROM numbered GROUP BY video_id, version
)
SELECT video_id, valid_from, lead(valid_from) OVER (PARTITION BY video_id ORDER BY version) AS valid_to,
       video_title, channel_id, channel_name, playlist_id, playlist_name, video_duration_seconds, captures
FROM versions
