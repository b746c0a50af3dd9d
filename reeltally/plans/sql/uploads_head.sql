-- The first five uploads of each known channel's uploads playlist.
WITH channels AS (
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
),
directory AS (
    SELECT channel_id, arg_max(uploads_playlist_id, (fetched_at, channel_title, handle, uploads_playlist_id)) AS uploads_playlist_id
    FROM channels WHERE channel_id IS NOT NULL GROUP BY channel_id
)
SELECT d.channel_id, i.item_pos, i.video_id, i.video_published_at
FROM directory d JOIN items i ON i.playlist_id = d.uploads_playlist_id
WHERE i.item_pos <= 5
