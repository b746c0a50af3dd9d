-- Per tracked channel in the latest ingest run: playlists, mapped videos, search hits, new videos.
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
),
pcount AS (SELECT channel_id, count(*) AS n FROM playlists GROUP BY channel_id),
mapped AS (
    SELECT channel_id, count(DISTINCT video_id) AS n FROM (
        SELECT p.channel_id, i.video_id FROM playlists p JOIN items i USING (playlist_id)
        JOIN marks m ON m.channel_id = p.channel_id WHERE i.video_published_at >= m.mark)
    GROUP BY channel_id
),
hcount AS (SELECT channel_id, count(*) AS n FROM hits WHERE video_id IS NOT NULL GROUP BY channel_id),
ncount AS (
    SELECT h.channel_id, count(*) AS n FROM hits h JOIN marks m USING (channel_id)
    JOIN run_items r ON r.video_id = h.video_id
    WHERE h.video_id IS NOT NULL AND r.published_at >= m.mark GROUP BY h.channel_id
)
SELECT m.channel_id, coalesce(p.n, 0) AS playlists, coalesce(mp.n, 0) AS mapped_videos,
       coalesce(h.n, 0) AS search_hits, coalesce(n.n, 0) AS new_videos, m.from_history
FROM marks m LEFT JOIN pcount p USING (channel_id) LEFT JOIN mapped mp USING (channel_id)
LEFT JOIN hcount h USING (channel_id) LEFT JOIN ncount n USING (channel_id)
