-- Playlists of every channel in listing order; a repeated playlist keeps its first place.
WITH pages AS (
    SELECT * FROM playlist_pages WHERE json_valid(body) AND json_type(body) = 'OBJECT'
          AND NOT list_contains(json_keys(body), 'error')
          AND json_type(body, '$.items') = 'ARRAY'
), listed AS (
    SELECT channel_id, page_no, CAST(i AS INTEGER) AS item_index,
           json_extract_string(body, '$.items[' || i || '].id') AS playlist_id,
           json_extract_string(body, '$.items[' || i || '].snippet.title') AS playlist_name
    FROM pages, LATERAL (SELECT unnest(range(CAST(json_array_length(body, '$.items') AS BIGINT))) AS i)
), first AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY channel_id, playlist_id
                                     ORDER BY page_no, item_index) AS rn
        FROM listed WHERE playlist_id IS NOT NULL)
    WHERE rn = 1
)
SELECT channel_id, playlist_id, playlist_name,
       CAST(row_number() OVER (PARTITION BY channel_id ORDER BY page_no, item_index, playlist_id) AS INTEGER) AS playlist_pos
FROM first
