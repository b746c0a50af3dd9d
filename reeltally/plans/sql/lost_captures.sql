-- Videos that only unusable pages were asked for on a day.
WITH pages AS (
    SELECT page_id, CAST(captured_at AS DATE) AS capture_date, requested_ids,
           coalesce(CASE WHEN json_valid(body) THEN json_valid(body) AND json_type(body) = 'OBJECT'
          AND NOT list_contains(json_keys(body), 'error') AND json_type(body, '$.items') = 'ARRAY' END, false) AS usable
    FROM video_pages
), asked AS (SELECT DISTINCT page_id, capture_date, usable, unnest(requested_ids) AS video_id FROM pages)
SELECT video_id, capture_date, count(*) AS unusable_pages,
       EXISTS (SELECT 1 FROM daily_metrics d WHERE d.video_id = a.video_id AND d.data_capture_date = a.capture_date) AS stored
FROM asked a WHERE video_id IS NOT NULL GROUP BY video_id, capture_date HAVING NOT bool_or(usable)
