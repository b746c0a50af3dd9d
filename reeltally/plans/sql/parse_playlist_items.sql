-- Each listed (playlist, video) with the position and publish time of its first listing.
WITH pages AS (
    SELECT DISTINCT playlist_id, page_no, body FROM playlist_item_pages WHERE json_valid(body) AND json_type(body) = 'OBJECT'
          AND NOT list_contains(json_keys(body), 'error')
          AND json_type(body, '$.items') = 'ARRAY'
), occurrences AS (
    SELECT playlist_id, page_no, CAST(i AS INTEGER) AS item_index,
           json_extract_string(body, '$.items[' || i || '].contentDetails.videoId') AS video_id,
           json_extract_string(body, '$.items[' || i || '].contentDetails.videoPublishedAt') AS published_text
    FROM pages, LATERAL (SELECT unnest(range(CAST(json_array_length(body, '$.items') AS BIGINT))) AS i)
), positioned AS (
    SELECT *, row_number() OVER (PARTITION BY playlist_id ORDER BY page_no, item_index, video_id) AS pos
    FROM occurrences WHERE video_id IS NOT NULL
)
SELECT playlist_id, video_id,
       CAST(published_text AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS video_published_at,
       pos AS item_pos
FROM (SELECT *, row_number() OVER (PARTITION BY playlist_id, video_id ORDER BY pos) AS rn FROM positioned)
WHERE rn = 1
