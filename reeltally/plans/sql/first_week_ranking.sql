-- Each video's views after seven days against its channel's other videos.
WITH typed AS (
    SELECT * REPLACE (CAST(published_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS published_at) FROM daily_metrics
), daily AS (
    SELECT DISTINCT ON (video_id, data_capture_date) * FROM typed
    ORDER BY data_capture_timestamp_utc DESC, video_title DESC, channel_name DESC, channel_id DESC,
             playlist_id DESC NULLS LAST, playlist_name DESC NULLS LAST, published_at DESC, video_duration_seconds DESC,
             like_count DESC, view_count DESC, comment_count DESC
), latest AS (
    SELECT DISTINCT ON (video_id) * FROM typed
    ORDER BY data_capture_timestamp_utc DESC, video_title DESC, channel_name DESC, channel_id DESC,
             playlist_id DESC NULLS LAST, playlist_name DESC NULLS LAST, published_at DESC, video_duration_seconds DESC,
             like_count DESC, view_count DESC, comment_count DESC
), week AS (
    SELECT l.video_id, l.channel_id, l.published_at, d.view_count AS views_day_7
    FROM latest l JOIN daily d ON d.video_id = l.video_id AND d.data_capture_date = CAST(l.published_at AS DATE) + 7
), ranked AS (
    SELECT video_id, channel_id, views_day_7, count(*) OVER c AS channel_videos,
           quantile_cont(CAST(views_day_7 AS DOUBLE), 0.5) OVER c AS channel_median,
           rank() OVER (PARTITION BY channel_id ORDER BY views_day_7 DESC) AS rank_in_channel, published_at
    FROM week WINDOW c AS (PARTITION BY channel_id)
)
SELECT video_id, channel_id, views_day_7, channel_videos, channel_median,
       CASE WHEN channel_median <> 0 THEN views_day_7 / channel_median END AS times_median, rank_in_channel
FROM ranked
