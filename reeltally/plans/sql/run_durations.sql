-- How long each run took, and what became of those without an end.
SELECT r.run_id, r.job, r.started_at, e.finished_at,
       CAST(floor((epoch_us(e.finished_at) - epoch_us(r.started_at)) / 1000000) AS BIGINT) AS duration_seconds,
       CASE WHEN e.run_id IS NOT NULL THEN 'finished'
            WHEN EXISTS (SELECT 1 FROM fetch_runs n WHERE n.job = r.job AND n.started_at > r.started_at) THEN 'stalled'
            ELSE 'running' END AS state
FROM fetch_runs r LEFT JOIN run_ends e USING (run_id)
