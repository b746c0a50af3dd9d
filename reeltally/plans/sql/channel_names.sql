-- Every name each channel has carried, with when it was seen.
SELECT channel_id, channel_name, min(data_capture_date) AS first_seen,
       max(data_capture_date) AS last_seen, count(*) AS rows
FROM daily_metrics GROUP BY channel_id, channel_name
