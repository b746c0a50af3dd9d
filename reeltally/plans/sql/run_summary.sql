-- Per job run: pages landed, listing pages, unusable pages, items and distinct videos.
WITH video AS (
    SELECT run_id, count(DISTINCT page_id) AS n FROM video_pages GROUP BY run_id
), listing AS (
    SELECT run_id, count(DISTINCT page_id) AS n FROM (
        SELECT run_id, page_id FROM playlist_item_pages
        UNION ALL SELECT run_id, page_id FROM playlist_pages
        UNION ALL SELECT run_id, page_id FROM search_pages
        UNION ALL SELECT run_id, page_id FROM channel_pages)
    GROUP BY run_id
), landed AS (
    SELECT 'video_pages' AS source, page_id, run_id, body FROM video_pages
    UNION ALL SELECT 'playlist_item_pages', page_id, run_id, body FROM playlist_item_pages
    UNION ALL SELECT 'playlist_pages', page_id, run_id, body FROM playlist_pages
    UNION ALL SELECT 'search_pages', page_id, run_id, body FROM search_pages
    UNION ALL SELECT 'channel_pages', page_id, run_id, body FROM channel_pages
), bad AS (
    SELECT run_id, count(*) AS n FROM (
        SELECT DISTINCT source, page_id, run_id,
               CASE WHEN NOT json_valid(body) THEN 'malformed'
                    WHEN json_type(body) = 'OBJECT' AND list_contains(json_keys(body), 'error') THEN 'error'
                    WHEN coalesce(json_type(body, '$.items'), '') <> 'ARRAY' THEN 'no_items'
               END AS reason
        FROM landed)
    WHERE reason IS NOT NULL AND NOT (source = 'channel_pages' AND reason = 'no_items')
    GROUP BY run_id
), pages AS (
    SELECT DISTINCT page_id, run_id, body FROM video_pages WHERE json_valid(body) AND json_type(body) = 'OBJECT'
          AND NOT list_contains(json_keys(body), 'error')
          AND json_type(body, '$.items') = 'ARRAY'
), items AS (
    SELECT run_id, count(*) AS items, count(DISTINCT json_extract_string(body, '$.items[' || i || '].id')) AS videos
    FROM pages, LATERAL (SELECT unnest(range(CAST(json_array_length(body, '$.items') AS BIGINT))) AS i)
    GROUP BY run_id
)
SELECT f.run_id, f.job, f.started_at, f.status,
       coalesce(v.n, 0) AS video_pages_landed, coalesce(l.n, 0) AS listing_pages,
       coalesce(b.n, 0) AS bad_pages, coalesce(i.items, 0) AS items, coalesce(i.videos, 0) AS videos
FROM fetch_runs f
LEFT JOIN video v USING (run_id) LEFT JOIN listing l USING (run_id)
LEFT JOIN bad b USING (run_id) LEFT JOIN items i USING (run_id)
