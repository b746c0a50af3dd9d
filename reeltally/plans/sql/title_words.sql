-- Words in video titles and how their videos do against the channel's mean.
WITH typed AS (
    SELECT * REPLACE (CAST(published_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS published_at) FROM daily_metrics
), latest AS (
    SELECT DISTINCT ON (video_id) * FROM typed
    ORDER BY data_capture_timestamp_utc DESC, video_title DESC, channel_name DESC, channel_id DESC,
             playlist_id DESC NULLS LAST, playlist_name DESC NULLS LAST, published_at DESC, video_duration_seconds DESC,
             like_count DESC, view_count DESC, comment_count DESC
), relative AS (
    SELECT video_id, channel_id, video_title, view_count / nullif(avg(view_count) OVER (PARTITION BY channel_id), 0) AS relative FROM latest
), words AS (
    SELECT DISTINCT video_id, channel_id, relative, nfc_normalize(lower(w)) AS word
    FROM (SELECT *, unnest(regexp_extract_all(video_title, '[\p{L}\p{M}\p{N}]+')) AS w FROM relative)
)
SELECT word, count(*) AS videos, count(DISTINCT channel_id) AS channels, avg(relative) AS relative_views FROM words GROUP BY word
