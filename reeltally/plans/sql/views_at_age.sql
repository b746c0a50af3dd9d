-- Views one, seven and twenty-eight days after the publish date.
WITH typed AS (
    SELECT video_id, video_title, channel_name, channel_id, playlist_id, playlist_name,
           CAST(published_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS published_at,
           video_duration_seconds, like_count, view_count, comment_count,
           data_capture_date, data_capture_timestamp_utc
    FROM daily_metrics
), daily AS (
    SELECT video_id, video_title, channel_name, channel_id, playlist_id, playlist_name, published_at,
       video_duration_seconds, like_count, view_count, comment_count, data_capture_date,
       data_capture_timestamp_utc FROM (
        SELECT *, row_number() OVER (
            PARTITION BY video_id, data_capture_date
            ORDER BY data_capture_timestamp_utc DESC NULLS LAST, video_id DESC NULLS LAST,
                 video_title DESC NULLS LAST, channel_name DESC NULLS LAST, channel_id DESC NULLS LAST,
                 playlist_id DESC NULLS LAST, playlist_name DESC NULLS LAST, published_at DESC NULLS LAST,
                 video_duration_seconds DESC NULLS LAST, like_count DESC NULLS LAST,
                 view_count DESC NULLS LAST, comment_count DESC NULLS LAST, data_capture_date DESC NULLS LAST) AS rn
        FROM typed) WHERE rn = 1
), latest AS (
    SELECT video_id, video_title, channel_name, channel_id, playlist_id, playlist_name, published_at,
       video_duration_seconds, like_count, view_count, comment_count, data_capture_date,
       data_capture_timestamp_utc FROM (
        SELECT *, row_number() OVER (
            PARTITION BY video_id
            ORDER BY data_capture_timestamp_utc DESC NULLS LAST, video_id DESC NULLS LAST,
                 video_title DESC NULLS LAST, channel_name DESC NULLS LAST, channel_id DESC NULLS LAST,
                 playlist_id DESC NULLS LAST, playlist_name DESC NULLS LAST, published_at DESC NULLS LAST,
                 video_duration_seconds DESC NULLS LAST, like_count DESC NULLS LAST,
                 view_count DESC NULLS LAST, comment_count DESC NULLS LAST, data_capture_date DESC NULLS LAST) AS rn
        FROM typed) WHERE rn = 1
),
pub AS (SELECT video_id, published_at, CAST(published_at AS DATE) AS pub_date FROM latest)
SELECT p.video_id, p.published_at,
       max(CASE WHEN d.data_capture_date = p.pub_date + 1 THEN d.view_count END) AS views_day_1,
       max(CASE WHEN d.data_capture_date = p.pub_date + 7 THEN d.view_count END) AS views_day_7,
       max(CASE WHEN d.data_capture_date = p.pub_date + 28 THEN d.view_count END) AS views_day_28
FROM daily d JOIN pub p USING (video_id)
WHERE d.data_capture_date >= p.pub_date
GROUP BY p.video_id, p.published_at
