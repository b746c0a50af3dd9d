-- One row per returned channel from its newest lookup, with the number of lookups.
WITH channels AS (
    SELECT page_id, run_id, fetched_at, request_id, request_handle,
           json_extract_string(body_ok, '$.items[0].id') AS channel_id,
           json_extract_string(body_ok, '$.items[0].snippet.title') AS channel_title,
           json_extract_string(body_ok, '$.items[0].snippet.customUrl') AS handle,
           json_extract_string(body_ok, '$.items[0].contentDetails.relatedPlaylists.uploads') AS uploads_playlist_id
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS body_ok FROM channel_pages)
)
SELECT channel_id,
       arg_max(channel_title, (fetched_at, channel_title, handle, uploads_playlist_id)) AS channel_title,
       arg_max(handle, (fetched_at, channel_title, handle, uploads_playlist_id)) AS handle,
       arg_max(uploads_playlist_id, (fetched_at, channel_title, handle, uploads_playlist_id)) AS uploads_playlist_id,
       count(DISTINCT page_id) AS lookups
FROM channels WHERE channel_id IS NOT NULL
GROUP BY channel_id
