-- Videos whose latest row has no playlist although an own playlist lists them now.
WITH typed AS (
    SELECT video_id, video_title, channel_name, channel_id, playlist_id, playlist_name,
           CAST(published_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS published_at,
           video_duration_seconds, like_count, view_count, comment_count,
           data_capture_date, data_capture_timestamp_utc
    FROM daily_metrics
), latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY data_capture_timestamp_utc DESC NULLS LAST,
            video_id DESC NULLS LAST, video_title DESC NULLS LAST, channel_name DESC NULLS LAST,
            channel_id DESC NULLS LAST, playlist_id DESC NULLS LAST, playlist_name DESC NULLS LAST,
            published_at DESC NULLS LAST, video_duration_seconds DESC NULLS LAST, like_count DESC NULLS LAST,
            view_count DESC NULLS LAST, comment_count DESC NULLS LAST, data_capture_date DESC NULLS LAST) AS rn
        FROM typed) WHERE rn = 1
), pl_pages AS (
    SELECT * FROM playlist_pages WHERE json_valid(body) AND json_type(body) = 'OBJECT'
          AND NOT list_contains(json_keys(body), 'error')
          AND json_type(body, '$.items') = 'ARRAY'
), pl_listed AS (
    SELECT channel_id, page_no, CAST(i AS INTEGER) AS item_index,
           json_extract_string(body, '$.items[' || i || '].id') AS playlist_id,
           json_extract_string(body, '$.items[' || i || '].snippet.title') AS playlist_name
    FROM pl_pages, LATERAL (SELECT unnest(range(CAST(json_array_length(body, '$.items') AS BIGINT))) AS i)
), pl_first AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY channel_id, playlist_id ORDER BY page_no, item_index) AS rn
        FROM pl_listed WHERE playlist_id IS NOT NULL)
    WHERE rn = 1
), playlists AS (
    SELECT channel_id, playlist_id, playlist_name,
           CAST(row_number() OVER (PARTITION BY channel_id ORDER BY page_no, item_index, playlist_id) AS INTEGER) AS playlist_pos
    FROM pl_first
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
firsts AS (
    SELECT p.channel_id, i.video_id, arg_min(p.playlist_id, p.playlist_pos) AS playlist_id,
           arg_min(p.playlist_name, p.playlist_pos) AS playlist_name
    FROM playlists p JOIN items i USING (playlist_id) GROUP BY p.channel_id, i.video_id
)
SELECT l.video_id, l.channel_id, f.playlist_id, f.playlist_name
FROM latest l JOIN firsts f ON f.channel_id = l.channel_id AND f.video_id = l.video_id
WHERE l.playlist_id IS NULL
