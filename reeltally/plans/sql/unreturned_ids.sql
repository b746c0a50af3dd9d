-- Requested ids that a usable video page's reply did not return.
WITH pages AS (
    SELECT DISTINCT page_id, run_id, captured_at, requested_ids, body FROM video_pages WHERE json_valid(body) AND json_type(body) = 'OBJECT'
          AND NOT list_contains(json_keys(body), 'error')
          AND json_type(body, '$.items') = 'ARRAY'
), requested AS (
    SELECT DISTINCT page_id, run_id, captured_at, unnest(requested_ids) AS video_id FROM pages
), returned AS (
    SELECT page_id, json_extract_string(body, '$.items[' || i || '].id') AS video_id
    FROM pages, LATERAL (SELECT unnest(range(CAST(json_array_length(body, '$.items') AS BIGINT))) AS i)
)
SELECT r.page_id, r.video_id, r.run_id, r.captured_at FROM requested r
WHERE NOT EXISTS (SELECT 1 FROM returned t WHERE t.page_id = r.page_id AND t.video_id = r.video_id)
