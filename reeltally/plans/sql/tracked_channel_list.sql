-- Configured channels: trimmed, empty entries dropped, each once at its first position.
WITH tracked AS (
    SELECT channel_id, CAST(min(position) AS INTEGER) AS position FROM (
        SELECT regexp_replace(entry, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS channel_id, position
        FROM tracked_channels)
    WHERE channel_id <> ''
    GROUP BY channel_id
)
SELECT * FROM tracked
