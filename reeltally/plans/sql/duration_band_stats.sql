-- Videos and current views per length band.
WITH typed AS (
    SELECT video_id, video_title, channel_name, channel_id, playlist_id, playlist_name,
           CAST(published_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS published_at,
           video_duration_seconds, like_count, view_count, comment_count,
           data_capture_date, data_capture_timestamp_utc
    FROM daily_metrics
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
)
SELECT band, count(*) AS videos, CAST(sum(view_count) AS BIGINT) AS total_views,
       max(view_count) AS max_views
FROM (SELECT *, CASE WHEN video_duration_seconds = 0 THEN 'unknown'
                     WHEN video_duration_seconds BETWEEN 1 AND 60 THEN 'short'
                     WHEN video_duration_seconds BETWEEN 61 AND 600 THEN 'medium'
                     WHEN video_duration_seconds BETWEEN 601 AND 3600 THEN 'long'
                     WHEN video_duration_seconds > 3600 THEN 'very_long' END AS band
      FROM latest)
GROUP BY band
