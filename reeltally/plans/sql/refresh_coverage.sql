-- Per refresh run: ids requested by usable pages, returned, not returned, zero-view items.
WITH pages AS (
    SELECT DISTINCT page_id, run_id, requested_ids, body FROM video_pages
    WHERE json_valid(body) AND json_type(body) = 'OBJECT'
          AND NOT list_contains(json_keys(body), 'error')
          AND json_type(body, '$.items') = 'ARRAY'
), requested AS (
    SELECT DISTINCT run_id, unnest(requested_ids) AS video_id FROM pages
), returned AS (
    SELECT run_id, json_extract_string(body, '$.items[' || i || '].id') AS video_id,
           coalesce(CAST(json_extract_string(body, '$.items[' || i || '].statistics.viewCount') AS BIGINT), 0) AS views
    FROM pages, LATERAL (SELECT unnest(range(CAST(json_array_length(body, '$.items') AS BIGINT))) AS i)
), per_video AS (
    SELECT r.run_id, r.video_id, (SELECT max(views) FROM returned t WHERE t.run_id = r.run_id AND t.video_id = r.video_id) AS views
    FROM requested r
), counts AS (
    SELECT run_id, count(*) AS requested, count(views) AS returned,
           count(CASE WHEN views = 0 THEN 1 END) AS returned_zero_views
    FROM per_video GROUP BY run_id
)
SELECT f.run_id, f.started_at, f.status,
       coalesce(c.requested, 0) AS requested, coalesce(c.returned, 0) AS returned,
       coalesce(c.requested, 0) - coalesce(c.returned, 0) AS not_returned,
       coalesce(c.returned_zero_views, 0) AS returned_zero_views
FROM fetch_runs f LEFT JOIN counts c USING (run_id)
WHERE f.job = 'refresh'
