-- Search hits of the latest ingest run for tracked channels published at or after the mark.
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
), ingest_run AS (
    SELECT run_id, started_at FROM fetch_runs WHERE job = 'ingest' ORDER BY started_at DESC, run_id DESC LIMIT 1
), newest AS (SELECT channel_id, max(published_at) AS newest FROM typed GROUP BY channel_id),
marks AS (
    SELECT t.channel_id, coalesce(n.newest, (SELECT started_at FROM ingest_run) - INTERVAL 24 HOUR) AS mark,
           n.newest IS NOT NULL AS from_history
    FROM tracked t LEFT JOIN newest n USING (channel_id)
), run_pages AS (
    SELECT DISTINCT page_id, run_id, captured_at, body FROM video_pages
    WHERE run_id = (SELECT run_id FROM ingest_run) AND json_valid(body) AND json_type(body) = 'OBJECT'
          AND NOT list_contains(json_keys(body), 'error')
          AND json_type(body, '$.items') = 'ARRAY'
), run_raw AS (
    SELECT page_id, captured_at, i AS item_index, json_extract(body, '$.items[' || i || ']') AS item
    FROM run_pages, LATERAL (SELECT unnest(range(CAST(json_array_length(body, '$.items') AS BIGINT))) AS i)
), run_items AS (
    SELECT json_extract_string(item, '$.id') AS video_id, captured_at, item,
           CAST(json_extract_string(item, '$.snippet.publishedAt') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS published_at
    FROM (SELECT *, row_number() OVER (PARTITION BY json_extract_string(item, '$.id')
                                       ORDER BY captured_at DESC, page_id DESC, item_index DESC) AS rn
          FROM run_raw) WHERE rn = 1
),
hits AS (
    SELECT DISTINCT channel_id, json_extract_string(body, '$.items[' || i || '].id.videoId') AS video_id
    FROM search_pages, LATERAL (SELECT unnest(range(CAST(json_array_length(body, '$.items') AS BIGINT))) AS i)
    WHERE run_id = (SELECT run_id FROM ingest_run) AND json_valid(body) AND json_type(body) = 'OBJECT'
          AND NOT list_contains(json_keys(body), 'error')
          AND json_type(body, '$.items') = 'ARRAY'
)
SELECT h.channel_id, h.video_id, r.published_at, r.published_at > m.mark AS strictly_after
FROM hits h JOIN marks m USING (channel_id) JOIN run_items r ON r.video_id = h.video_id
WHERE h.video_id IS NOT NULL AND r.published_at >= m.mark
