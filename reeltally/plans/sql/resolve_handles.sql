-- Channel id per normalised handle, from the newest lookup that returned one.
WITH channels AS (
    SELECT page_id, run_id, fetched_at, request_id, request_handle,
           json_extract_string(body_ok, '$.items[0].id') AS channel_id,
           json_extract_string(body_ok, '$.items[0].snippet.title') AS channel_title,
           json_extract_string(body_ok, '$.items[0].snippet.customUrl') AS handle,
           json_extract_string(body_ok, '$.items[0].contentDetails.relatedPlaylists.uploads') AS uploads_playlist_id
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS body_ok FROM channel_pages)
),
keyed AS (
    SELECT lower(regexp_replace(regexp_replace(request_handle, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^@', '')) AS handle_key,
           fetched_at, channel_id
    FROM channels WHERE request_handle IS NOT NULL
)
SELECT handle_key,
       (SELECT k2.channel_id FROM keyed k2 WHERE k2.handle_key = k.handle_key AND k2.channel_id IS NOT NULL
        ORDER BY k2.fetched_at DESC, k2.channel_id DESC LIMIT 1) AS channel_id
FROM (SELECT DISTINCT handle_key FROM keyed) k
