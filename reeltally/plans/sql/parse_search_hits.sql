-- Distinct video hits per run and channel, with the smallest mark sent.
WITH pages AS (
    SELECT * FROM search_pages WHERE json_valid(body) AND json_type(body) = 'OBJECT'
          AND NOT list_contains(json_keys(body), 'error')
          AND json_type(body, '$.items') = 'ARRAY'
), hits AS (
    SELECT DISTINCT run_id, channel_id,
           json_extract_string(body, '$.items[' || i || '].id.videoId') AS video_id
    FROM pages, LATERAL (SELECT unnest(range(CAST(json_array_length(body, '$.items') AS BIGINT))) AS i)
), marks AS (
    SELECT run_id, channel_id, min(published_after) AS published_after
    FROM search_pages GROUP BY run_id, channel_id
)
SELECT h.run_id, h.channel_id, h.video_id, m.published_after
FROM hits h JOIN marks m USING (run_id, channel_id)
WHERE h.video_id IS NOT NULL
