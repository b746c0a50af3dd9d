-- Rows the latest refresh run stages: fresh item values, playlists carried from candidates.
WITH typed AS (
    SELECT video_id, video_title, channel_name, channel_id, playlist_id, playlist_name,
           CAST(published_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS published_at,
           video_duration_seconds, like_count, view_count, comment_count,
           data_capture_date, data_capture_timestamp_utc
    FROM daily_metrics
),
run AS (SELECT run_id, started_at FROM fetch_runs WHERE job = 'refresh' ORDER BY started_at DESC, run_id DESC LIMIT 1),
recent AS (SELECT * FROM typed WHERE published_at >= (SELECT started_at FROM run) - INTERVAL 28 DAY),
cands AS (
    SELECT video_id, playlist_id, playlist_name FROM (
        SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY data_capture_timestamp_utc DESC NULLS LAST,
            video_id DESC NULLS LAST, video_title DESC NULLS LAST, channel_name DESC NULLS LAST,
            channel_id DESC NULLS LAST, playlist_id DESC NULLS LAST, playlist_name DESC NULLS LAST,
            published_at DESC NULLS LAST, video_duration_seconds DESC NULLS LAST, like_count DESC NULLS LAST,
            view_count DESC NULLS LAST, comment_count DESC NULLS LAST, data_capture_date DESC NULLS LAST) AS rn
        FROM recent) WHERE rn = 1
),
pages AS (
    SELECT DISTINCT page_id, run_id, captured_at, body FROM video_pages
    WHERE run_id = (SELECT run_id FROM run) AND json_valid(body) AND json_type(body) = 'OBJECT'
          AND NOT list_contains(json_keys(body), 'error')
          AND json_type(body, '$.items') = 'ARRAY'
), items AS (
    SELECT page_id, captured_at, i AS item_index, json_extract(body, '$.items[' || i || ']') AS item
    FROM pages, LATERAL (SELECT unnest(range(CAST(json_array_length(body, '$.items') AS BIGINT))) AS i)
), newest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY json_extract_string(item, '$.id')
                                     ORDER BY captured_at DESC, page_id DESC, item_index DESC) AS rn
        FROM items) WHERE rn = 1
)
SELECT json_extract_string(item, '$.id') AS video_id,
       json_extract_string(item, '$.snippet.title') AS video_title,
       json_extract_string(item, '$.snippet.channelTitle') AS channel_name,
       json_extract_string(item, '$.snippet.channelId') AS channel_id,
       c.playlist_id, c.playlist_name,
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
FROM newest n JOIN cands c ON c.video_id = json_extract_string(n.item, '$.id')
