-- Distinct duration texts of usable video pages with their length in seconds.
WITH pages AS (
    SELECT DISTINCT page_id, body FROM video_pages WHERE json_valid(body) AND json_type(body) = 'OBJECT'
          AND NOT list_contains(json_keys(body), 'error')
          AND json_type(body, '$.items') = 'ARRAY'
), texts AS (
    SELECT DISTINCT json_extract_string(body, '$.items[' || i || '].contentDetails.duration') AS duration_text
    FROM pages, LATERAL (SELECT unnest(range(CAST(json_array_length(body, '$.items') AS BIGINT))) AS i)
), classified AS (
    SELECT duration_text,
           regexp_full_match(duration_text, '^P(?:(\d+)W)?(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)(?:\.\d+)?S)?)?$')
             AND regexp_matches(duration_text, '\d') AND NOT ends_with(duration_text, 'T') AS supported
    FROM texts WHERE duration_text IS NOT NULL AND duration_text <> ''
)
SELECT duration_text, supported,
       CASE WHEN supported THEN
           coalesce(TRY_CAST(regexp_extract(duration_text, '^P(?:(\d+)W)?(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)(?:\.\d+)?S)?)?$', 1) AS BIGINT), 0) * 604800
         + coalesce(TRY_CAST(regexp_extract(duration_text, '^P(?:(\d+)W)?(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)(?:\.\d+)?S)?)?$', 2) AS BIGINT), 0) * 86400
         + coalesce(TRY_CAST(regexp_extract(duration_text, '^P(?:(\d+)W)?(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)(?:\.\d+)?S)?)?$', 3) AS BIGINT), 0) * 3600
         + coalesce(TRY_CAST(regexp_extract(duration_text, '^P(?:(\d+)W)?(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)(?:\.\d+)?S)?)?$', 4) AS BIGINT), 0) * 60
         + coalesce(TRY_CAST(regexp_extract(duration_text, '^P(?:(\d+)W)?(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)(?:\.\d+)?S)?)?$', 5) AS BIGINT), 0)
       END AS seconds
FROM classified
