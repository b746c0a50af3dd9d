-- Keys stored more than once: copies, distinct full rows, distinct capture times.
WITH rows_per AS (
    SELECT video_id, data_capture_date, data_capture_timestamp_utc, count(*) AS n
    FROM daily_metrics
    GROUP BY ALL
), distinct_rows AS (
    SELECT video_id, data_capture_date, count(*) AS distinct_rows
    FROM (SELECT DISTINCT * FROM daily_metrics)
    GROUP BY ALL
)
SELECT r.video_id, r.data_capture_date, CAST(sum(n) AS BIGINT) AS copies,
       CAST(any_value(d.distinct_rows) AS BIGINT) AS distinct_rows,
       count(*) AS distinct_timestamps
FROM rows_per r JOIN distinct_rows d USING (video_id, data_capture_date)
GROUP BY r.video_id, r.data_capture_date
HAVING sum(n) >= 2
