-- Videos due for refresh by the table restored to each run's start, against the requested ids.
WITH runs AS (
    SELECT run_id, started_at FROM fetch_runs
    WHERE job = 'refresh' AND started_at >= (SELECT min(changed_at) FROM snapshot_changes)
), copies AS (
    SELECT run_id, started_at, video_id, video_title, channel_name, channel_id, playlist_id, playlist_name, published_at, video_duration_seconds, like_count, view_count, comment_count, data_capture_date, data_capture_timestamp_utc, 1 AS n FROM runs, daily_metrics
    UNION ALL
    SELECT r.run_id, started_at, video_id, video_title, channel_name, channel_id, playlist_id, playlist_name, published_at, video_duration_seconds, like_count, view_count, comment_count, data_capture_date, data_capture_timestamp_utc, CASE change WHEN 'added' THEN -1 ELSE 1 END
    FROM runs r JOIN snapshot_changes c ON c.changed_at > r.started_at
), restored AS (
    SELECT run_id, started_at, video_id, published_at FROM copies
    GROUP BY run_id, started_at, video_id, video_title, channel_name, channel_id, playlist_id, playlist_name, published_at, video_duration_seconds, like_count, view_count, comment_count, data_capture_date, data_capture_timestamp_utc HAVING sum(n) > 0
), due AS (
    SELECT DISTINCT run_id, video_id FROM restored
    WHERE CAST(published_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' >= started_at - INTERVAL 28 DAY
), asked AS (
    SELECT DISTINCT run_id, video_id FROM (SELECT run_id, unnest(requested_ids) AS video_id FROM video_pages) WHERE video_id IS NOT NULL
), counts AS (
    SELECT r.run_id, r.started_at, (SELECT count(*) FROM due d WHERE d.run_id = r.run_id) AS candidates,
           (SELECT count(*) FROM asked a WHERE a.run_id = r.run_id) AS requested,
           (SELECT count(*) FROM due d JOIN asked a USING (run_id, video_id) WHERE d.run_id = r.run_id) AS covered
    FROM runs r
)
SELECT run_id, started_at, candidates, requested, covered, candidates - covered AS not_requested, requested - covered AS not_due FROM counts
