-- Tracked channels with no stored rows, on the 24-hour fallback.
WITH typed AS (
    SELECT video_id, video_title, channel_name, channel_id, playlist_id, playlist_name,
           CAST(published_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS published_at,
           video_duration_seconds, like_count, view_count, comment_count,
           data_capture_date, data_capture_timestamp_utc
    FROM daily_metrics
), tracked AS (
    SELECT channel_id, CAST(min(position) AS INTEGER) AS position FROM (
        SELECT regexp_replace(entry, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS channel_id, position
        FROM tracked_channels)
    WHERE channel_id <> ''
    GROUP BY channel_id
),
run AS (SELECT started_at FROM fetch_runs WHERE job = 'ingest' ORDER BY started_at DESC, run_id DESC LIMIT 1)
SELECT channel_id, position, (SELECT started_at FROM run) - INTERVAL 24 HOUR AS mark
FROM tracked WHERE channel_id NOT IN (SELECT channel_id FROM typed)
