-- Per tracked channel: uploads listed, already stored, and missing.
WITH tracked AS (
    SELECT channel_id, CAST(min(position) AS INTEGER) AS position FROM (
        SELECT regexp_replace(entry, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS channel_id, position
        FROM tracked_channels)
    WHERE channel_id <> ''
    GROUP BY channel_id
), channels AS (
    SELECT page_id, run_id, fetched_at, request_id, request_handle,
           json_extract_string(body_ok, '$.items[0].id') AS channel_id,
           json_extract_string(body_ok, '$.items[0].snippet.title') AS channel_title,
           json_extract_string(body_ok, '$.items[0].snippet.customUrl') AS handle,
           json_extract_string(body_ok, '$.items[0].contentDetails.relatedPlaylists.uploads') AS uploads_playlist_id
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS body_ok FROM channel_pages)
), it_pages AS (
    SELECT DISTINCT playlist_id, page_no, body FROM playlist_item_pages WHERE json_valid(body) AND json_type(body) = 'OBJECT'
          AND NOT list_contains(json_keys(body), 'error')
          AND json_type(body, '$.items') = 'ARRAY'
), it_occurrences AS (
    SELECT playlist_id, page_no, CAST(i AS INTEGER) AS item_index,
           json_extract_string(body, '$.items[' || i || '].contentDetails.videoId') AS video_id,
           json_extract_string(body, '$.items[' || i || '].contentDetails.videoPublishedAt') AS published_text
    FROM it_pages, LATERAL (SELECT unnest(range(CAST(json_array_length(body, '$.items') AS BIGINT))) AS i)
), it_positioned AS (
    SELECT *, row_number() OVER (PARTITION BY playlist_id ORDER BY page_no, item_index, video_id) AS pos
    FROM it_occurrences WHERE video_id IS NOT NULL
), items AS (
    SELECT playlist_id, video_id,
           CAST(published_text AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS video_published_at, pos AS item_pos
    FROM (SELECT *, row_number() OVER (PARTITION BY playlist_id, video_id ORDER BY pos) AS rn FROM it_positioned)
    WHERE rn = 1
), ups AS (
    SELECT request_id AS channel_id, max(uploads_playlist_id) AS uploads_playlist_id
    FROM channels WHERE request_id IS NOT NULL AND uploads_playlist_id IS NOT NULL
    GROUP BY request_id
), uploads AS (
    SELECT t.channel_id, i.video_id, i.video_published_at, i.item_pos
    FROM tracked t JOIN ups u USING (channel_id) JOIN items i ON i.playlist_id = u.uploads_playlist_id
),
per AS (
    SELECT channel_id, count(*) AS uploads,
           count(*) FILTER (WHERE video_id IN (SELECT video_id FROM daily_metrics)) AS stored
    FROM uploads GROUP BY channel_id
)
SELECT t.channel_id, coalesce(p.uploads, 0) AS uploads, coalesce(p.stored, 0) AS stored,
       coalesce(p.uploads, 0) - coalesce(p.stored, 0) AS missing
FROM tracked t LEFT JOIN per p USING (channel_id)
