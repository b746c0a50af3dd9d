-- What each run and each change by hand did to the snapshot table.
WITH keys AS (
    SELECT changed_at, run_id, video_id, data_capture_date, count(*) FILTER (change = 'added') AS a, count(*) FILTER (change = 'removed') AS r,
           max(view_count) FILTER (change = 'added') < max(view_count) FILTER (change = 'removed') AS fell,
           count(playlist_id) FILTER (change = 'removed') > 0 AND count(playlist_id) FILTER (change = 'added') = 0 AS lost
    FROM snapshot_changes GROUP BY ALL
)
SELECT changed_at, run_id, any_value(job) AS job, CAST(sum(a) AS BIGINT) AS rows_added, CAST(sum(r) AS BIGINT) AS rows_removed,
       count(*) FILTER (r = 0) AS keys_added, count(*) FILTER (a = 0) AS keys_removed, count(*) FILTER (a > 0 AND r > 0) AS keys_replaced,
       count(*) FILTER (a > 0 AND r > 0 AND fell) AS views_fell, count(*) FILTER (a > 0 AND r > 0 AND lost) AS playlists_lost
FROM keys LEFT JOIN fetch_runs USING (run_id) GROUP BY changed_at, run_id
