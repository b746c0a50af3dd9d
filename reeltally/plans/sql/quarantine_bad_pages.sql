-- Unusable landed pages of every page table, with the first matching reason.
WITH landed AS (
    SELECT 'video_pages' AS source, page_id, run_id, landed_at, body FROM video_pages
    UNION ALL SELECT 'playlist_item_pages', page_id, run_id, fetched_at, body FROM playlist_item_pages
    UNION ALL SELECT 'playlist_pages', page_id, run_id, fetched_at, body FROM playlist_pages
    UNION ALL SELECT 'search_pages', page_id, run_id, fetched_at, body FROM search_pages
    UNION ALL SELECT 'channel_pages', page_id, run_id, fetched_at, body FROM channel_pages
), classified AS (
    SELECT DISTINCT source, page_id, run_id, landed_at,
           CASE WHEN NOT json_valid(body) THEN 'malformed'
                WHEN json_type(body) = 'OBJECT' AND list_contains(json_keys(body), 'error') THEN 'error'
                WHEN coalesce(json_type(body, '$.items'), '') <> 'ARRAY' THEN 'no_items'
           END AS reason
    FROM landed
)
SELECT source, page_id, run_id, landed_at, reason FROM classified
WHERE reason IS NOT NULL AND NOT (source = 'channel_pages' AND reason = 'no_items')
