"""Fixed schemas: landed tables, JSON page bodies and the snapshot table.

Nothing is inferred.  Counters inside page bodies are quoted strings, so they
are declared as strings and cast afterwards; a ``long`` field in ``from_json``
would silently turn ``"12"`` into NULL.
"""

from pyspark.sql import types as T

S, L, I = T.StringType(), T.LongType(), T.IntegerType()
TS, D = T.TimestampType(), T.DateType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Landed tables -------------------------------------------------------------

VIDEO_PAGES = _struct(
    ("page_id", L), ("run_id", L), ("captured_at", TS), ("landed_at", TS),
    ("requested_ids", T.ArrayType(S)), ("body", S),
)
PLAYLIST_ITEM_PAGES = _struct(
    ("page_id", L), ("run_id", L), ("fetched_at", TS), ("playlist_id", S),
    ("page_no", I), ("body", S),
)
PLAYLIST_PAGES = _struct(
    ("page_id", L), ("run_id", L), ("fetched_at", TS), ("channel_id", S),
    ("page_no", I), ("body", S),
)
SEARCH_PAGES = _struct(
    ("page_id", L), ("run_id", L), ("fetched_at", TS), ("channel_id", S),
    ("published_after", S), ("page_no", I), ("body", S),
)
CHANNEL_PAGES = _struct(
    ("page_id", L), ("run_id", L), ("fetched_at", TS), ("request_id", S),
    ("request_handle", S), ("body", S),
)
TRACKED_CHANNELS = _struct(("entry_id", L), ("position", I), ("entry", S))
FETCH_RUNS = _struct(("run_id", L), ("job", S), ("started_at", TS), ("status", S))

# The snapshot table as exported: publish time still ISO-8601 text.
SNAPSHOT_EXPORT = _struct(
    ("video_id", S), ("video_title", S), ("channel_name", S), ("channel_id", S),
    ("playlist_id", S), ("playlist_name", S), ("published_at", S),
    ("video_duration_seconds", L), ("like_count", L), ("view_count", L),
    ("comment_count", L), ("data_capture_date", D), ("data_capture_timestamp_utc", TS),
)

# The snapshot row every job emits, in this column order.
SNAPSHOT = _struct(
    ("video_id", S), ("video_title", S), ("channel_name", S), ("channel_id", S),
    ("playlist_id", S), ("playlist_name", S), ("published_at", TS),
    ("video_duration_seconds", L), ("like_count", L), ("view_count", L),
    ("comment_count", L), ("data_capture_date", D), ("data_capture_timestamp_utc", TS),
)
# Stored beside a row that a fold of landed pages wrote; absent from all others.
FROM_PAGE = "from_page"
MARKED_SNAPSHOT = T.StructType([*SNAPSHOT.fields, T.StructField(FROM_PAGE, T.BooleanType(), True)])
SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT.fields]
SNAPSHOT_KEY = ["video_id", "data_capture_date"]
# The columns a merge overwrites on a key match.
SNAPSHOT_VALUE_COLUMNS = [c for c in SNAPSHOT_COLUMNS if c not in SNAPSHOT_KEY]

RUN_ENDS = _struct(("run_id", L), ("finished_at", TS))
# One row per row put into the exported table or taken out of it.
SNAPSHOT_CHANGES = T.StructType([
    *_struct(("change_id", L), ("run_id", L), ("changed_at", TS), ("change", S)).fields, *SNAPSHOT_EXPORT.fields,
])

LANDED = {
    "video_pages": VIDEO_PAGES,
    "playlist_item_pages": PLAYLIST_ITEM_PAGES,
    "playlist_pages": PLAYLIST_PAGES,
    "search_pages": SEARCH_PAGES,
    "channel_pages": CHANNEL_PAGES,
    "tracked_channels": TRACKED_CHANNELS,
    "fetch_runs": FETCH_RUNS,
    "run_ends": RUN_ENDS,
    "snapshot_changes": SNAPSHOT_CHANGES,
    "daily_metrics": SNAPSHOT_EXPORT,
}

# JSON page bodies ----------------------------------------------------------
# Every body schema carries ``error`` (kept as raw JSON text) and a corrupt-record
# column, so one parse tells valid, error and malformed bodies apart.

CORRUPT = "_corrupt_body"

VIDEO_ITEM = _struct(
    ("id", S),
    ("snippet", _struct(("publishedAt", S), ("channelId", S), ("title", S),
                        ("channelTitle", S))),
    ("contentDetails", _struct(("duration", S))),
    ("statistics", _struct(("viewCount", S), ("likeCount", S), ("commentCount", S))),
)
PLAYLIST_ITEM = _struct(("contentDetails", _struct(("videoId", S), ("videoPublishedAt", S))))
PLAYLIST = _struct(("id", S), ("snippet", _struct(("title", S), ("channelId", S))))
SEARCH_HIT = _struct(("id", _struct(("kind", S), ("videoId", S))))
CHANNEL = _struct(
    ("id", S),
    ("snippet", _struct(("title", S), ("customUrl", S))),
    ("contentDetails", _struct(("relatedPlaylists", _struct(("uploads", S))))),
)


def page_body(item_schema: T.StructType) -> T.StructType:
    return _struct(("items", T.ArrayType(item_schema)), ("error", S), (CORRUPT, S))


VIDEO_BODY = page_body(VIDEO_ITEM)
PLAYLIST_ITEM_BODY = page_body(PLAYLIST_ITEM)
PLAYLIST_BODY = page_body(PLAYLIST)
SEARCH_BODY = page_body(SEARCH_HIT)
CHANNEL_BODY = page_body(CHANNEL)
