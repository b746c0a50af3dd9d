-- Landed pages whose run is unknown, failed or still running.
WITH landed AS (
    SELECT DISTINCT source, page_id, run_id FROM (
        SELECT 'video_pages' AS source, page_id, run_id FROM video_pages
        UNION ALL SELECT 'playlist_item_pages', page_id, run_id FROM playlist_item_pages
        UNION ALL SELECT 'playlist_pages', page_id, run_id FROM playlist_pages
        UNION ALL SELECT 'search_pages', page_id, run_id FROM search_pages
        UNION ALL SELECT 'channel_pages', page_id, run_id FROM channel_pages)
)
SELECT l.source, l.page_id, l.run_id,
       CASE WHEN f.run_id IS NULL THEN 'unknown' WHEN f.status IS NULL THEN 'running' ELSE 'failed' END AS run_status
FROM landed l LEFT JOIN fetch_runs f USING (run_id)
WHERE f.run_id IS NULL OR f.status IS NULL OR f.status = 'failed'
