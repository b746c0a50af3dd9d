-- One row per channel lookup with the channel its first item returned.
SELECT page_id, run_id, fetched_at, request_id, request_handle,
       json_extract_string(body_ok, '$.items[0].id') AS channel_id,
       json_extract_string(body_ok, '$.items[0].snippet.title') AS channel_title,
       json_extract_string(body_ok, '$.items[0].snippet.customUrl') AS handle,
       json_extract_string(body_ok, '$.items[0].contentDetails.relatedPlaylists.uploads') AS uploads_playlist_id
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS body_ok FROM channel_pages)
