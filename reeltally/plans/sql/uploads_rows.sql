-- Newest captured details of every uploads-playlist video, labelled 'Uploads'.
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
),
listed AS (
    SELECT i.video_id, min(d.uploads_playlist_id) AS playlist_id
    FROM directory d JOIN items i ON i.playlist_id = d.uploads_playlist_id
    WHERE d.uploads_playlist_id IS NOT NULL
    GROUP BY i.video_id
),
pages AS (SELECT DISTINCT page_id, run_id, captured_at, body FROM video_pages WHERE json_valid(body) AND json_type(body) = 'OBJECT'
          AND NOT list_contains(json_keys(body), 'error')
          AND json_type(body, '$.items') = 'ARRAY'),
raw AS (
    SELECT page_id, captured_at, i AS item_index, json_extract(body, '$.items[' || i || ']') AS item
    FROM pages, LATERAL (SELECT unnest(range(CAST(json_array_length(body, '$.items') AS BIGINT))) AS i)
),
newest AS (
    SELECT * FROM (
        SELECT r.*, l.playlist_id, row_number() OVER (PARTITION BY l.video_id
                                   ORDER BY r.captured_at DESC, r.page_id DESC, r.item_index DESC) AS rn
        FROM raw r JOIN listed l ON l.video_id = json_extract_string(r.item, '$.id'))
    WHERE rn = 1
)
SELECT json_extract_string(item, '$.id') AS video_id, json_extract_string(item, '$.snippet.title') AS video_title,
       json_extract_string(item, '$.snippet.channelTitle') AS channel_name,
       json_extract_string(item, '$.snippet.channelId') AS channel_id,
       playlist_id, 'Uploads' AS playlist_name,
       CAST(json_extract_string(item, '$.snippet.publishedAt') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS published_at,
       CASE WHEN coalesce(json_extract_string(item, '$.contentDetails.duration'), '') = '' THEN 0 ELSE
           coalesce(TRY_CAST(regexp_extract(json_extract_string(item, '$.contentDetails.duration'), '^P(?:(\d+)W)?(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)(?:\.\d+)?S)?)?$', 1) AS BIGINT), 0) * 604800
         + coalesce(TRY_CAST(regexp_extract(json_extract_string(item, '$.contentDetails.duration'), '^P(?:(\d+)W)?(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)(?:\.\d+)?S)?)?$', 2) AS BIGINT), 0) * 86400
         + coalesce(TRY_CAST(regexp_extract(json_extract_string(item, '$.contentDetails.duration'), '^P(?:(\d+)W)?(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)(?:\.\d+)?S)?)?$', 3) AS BIGINT), 0) * 3600
         + coalesce(TRY_CAST(regexp_extract(json_extract_string(item, '$.contentDetails.duration'), '^P(?:(\d+)W)?(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)(?:\.\d+)?S)?)?$', 4) AS BIGINT), 0) * 60
         + coalesce(TRY_CAST(regexp_extract(json_extract_string(item, '$.contentDetails.duration'), '^P(?:(\d+)W)?(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)(?:\.\d+)?S)?)?$', 5) AS BIGINT), 0)
       END AS video_duration_seconds,
       coalesce(CAST(json_extract_string(item, '$.statistics.likeCount') AS BIGINT), 0) AS like_count,
       coalesce(CAST(json_extract_string(item, '$.statistics.viewCount') AS BIGINT), 0) AS view_count,
       coalesce(CAST(json_extract_string(item, '$.statistics.commentCount') AS BIGINT), 0) AS comment_count,
       CAST(captured_at AS DATE) AS data_capture_date,
       captured_at AS data_capture_timestamp_utc
FROM newest
