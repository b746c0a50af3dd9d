-- Marks sent by the latest ingest run's searches against the marks the table implies.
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
run AS (SELECT run_id, started_at FROM fetch_runs WHERE job = 'ingest' ORDER BY started_at DESC, run_id DESC LIMIT 1),
newest AS (SELECT channel_id, max(published_at) AS newest FROM typed GROUP BY channel_id),
marks AS (
    SELECT t.channel_id, strftime(coalesce(n.newest, (SELECT started_at FROM run) - INTERVAL 24 HOUR), '%Y-%m-%dT%H:%M:%SZ') AS mark_text
    FROM tracked t LEFT JOIN newest n USING (channel_id)),
sent AS (SELECT DISTINCT channel_id, published_after FROM search_pages WHERE run_id = (SELECT run_id FROM run))
SELECT s.channel_id, s.published_after, m.mark_text AS expected, s.published_after = m.mark_text AS matches
FROM sent s JOIN marks m USING (channel_id)
