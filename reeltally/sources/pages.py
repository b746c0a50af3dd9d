"""Parsing landed API response pages.

Usable pages are JSON objects holding an ``items`` array; other bodies are
quarantined with a reason (``malformed``, ``error`` or ``no_items``) and never
reach the parsed tables.  A body is parsed once with ``from_json`` and a fixed
schema; a block of an unexpected type reads as absent and the rest of its page
is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally import schemas
from reeltally.functions import counter, duration_seconds, parse_instant

_BODY_SCHEMAS = {
    "video_pages": schemas.VIDEO_BODY,
    "playlist_item_pages": schemas.PLAYLIST_ITEM_BODY,
    "playlist_pages": schemas.PLAYLIST_BODY,
    "search_pages": schemas.SEARCH_BODY,
    "channel_pages": schemas.CHANNEL_BODY,
}
PAGE_SOURCES = list(_BODY_SCHEMAS)


def parse_body(body: Column, source: str) -> Column:
    return F.from_json(
        body, _BODY_SCHEMAS[source], {"columnNameOfCorruptRecord": schemas.CORRUPT}
    )


def is_json(body: Column) -> Column:
    """True for one JSON value with nothing after it.

    The value has to be whole as the only element of an array, and as a member
    of an object with another member behind it: text after the value can close
    one of the two, but not both.
    """
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    followed = F.get_json_object(F.concat(F.lit('{"a":'), body, F.lit(',"z":1}')), "$.z") == "1"
    return F.coalesce(alone & followed, F.lit(False))


def has_error(body: Column) -> Column:
    """True for an object with an ``error`` member, whatever its value."""
    # Keys are listed only where the name can occur, plainly or escaped.
    named = body.rlike(r'"error"|\\u00')
    return F.coalesce(named & F.array_contains(F.json_object_keys(body), "error"), F.lit(False))


def unusable_reason(body: Column) -> Column:
    """NULL for a usable page, else the first matching quarantine reason."""
    return (
        F.when(~is_json(body) | body.isNull(), "malformed")
        .when(has_error(body), "error")
        .when(F.json_array_length(F.get_json_object(body, "$.items")).isNull(), "no_items")
    )


def usable_pages(pages: DataFrame) -> DataFrame:
    """Usable pages, also those with an empty ``items`` array; bodies are not parsed into items."""
    return pages.where(unusable_reason(F.col("body")).isNull())


def page_items(pages: DataFrame, source: str) -> DataFrame:
    """One row per item of every usable page: its columns but ``body``, item_index and item.

    Unusable pages are told apart inside the exploded array.  A filter on the
    pages would make the optimizer copy the parse into it.
    """
    parsed = pages.withColumn("parsed", parse_body(F.col("body"), source))
    usable = F.col("parsed.items").isNotNull() & ~has_error(F.col("body")) & is_json(F.col("body"))
    kept = [c for c in pages.columns if c != "body"]
    return parsed.select(
        *kept, F.posexplode_outer(F.when(usable, F.col("parsed.items"))).alias("item_index", "item")
    ).where(F.col("item_index").isNotNull())


def quarantined_pages(pages: DataFrame, source: str) -> DataFrame:
    """Unusable pages of one source: (source, page_id, run_id, landed_at, reason).

    Redelivered copies of a page appear once.  A channel lookup without items is
    a normal reply for an unknown channel and is not quarantined.
    """
    landed = "landed_at" if "landed_at" in pages.columns else "fetched_at"
    bad = pages.withColumn("reason", unusable_reason(F.col("body"))).where(F.col("reason").isNotNull())
    if source == "channel_pages":
        bad = bad.where(F.col("reason") != "no_items")
    return bad.select(
        F.lit(source).alias("source"), "page_id", "run_id",
        F.col(landed).alias("landed_at"), "reason",
    ).dropDuplicates(["source", "page_id"])


def quarantine_bad_pages(landing) -> DataFrame:
    """Unusable pages of every page table, one row per (source, page_id)."""
    parts = [quarantined_pages(landing.table(s), s) for s in PAGE_SOURCES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _required(col: Column, what: str) -> Column:
    fail = F.raise_error(F.lit(f"video item lacks required field {what}")).cast("string")
    return F.coalesce(col, fail)


def parse_video_pages(video_pages: DataFrame, collapse_redeliveries: bool = True) -> DataFrame:
    """One typed row per item of every usable video-details page.

    Redelivered pages (equal ``page_id``) count once; copies are identical, so a
    stream that only takes minima or folds may skip the collapse.  Durations and
    counters are converted; an item missing a required field fails the job.
    """
    items = page_items(video_pages.select("page_id", "run_id", "captured_at", "body"), "video_pages")
    if collapse_redeliveries:
        items = items.dropDuplicates(["page_id", "item_index"])
    it = F.col("item")
    return items.select(
        "page_id",
        F.col("item_index").cast("int").alias("item_index"),
        "run_id",
        "captured_at",
        _required(it["id"], "id").alias("video_id"),
        _required(it["snippet"]["title"], "snippet.title").alias("video_title"),
        _required(it["snippet"]["channelId"], "snippet.channelId").alias("channel_id"),
        _required(it["snippet"]["channelTitle"], "snippet.channelTitle").alias("channel_name"),
        parse_instant(
            _required(it["snippet"]["publishedAt"], "snippet.publishedAt"), "publishedAt"
        ).alias("published_at"),
        duration_seconds(it["contentDetails"]["duration"]).alias("video_duration_seconds"),
        counter(it["statistics"]["likeCount"]).alias("like_count"),
        counter(it["statistics"]["viewCount"]).alias("view_count"),
        counter(it["statistics"]["commentCount"]).alias("comment_count"),
    )


def asked_and_returned(video_pages: DataFrame) -> DataFrame:
    """(video_id, captured_at, returned): ids that usable pages were asked for, and ids they returned."""
    parsed = video_pages.select("captured_at", "requested_ids", "body").withColumn(
        "parsed", parse_body(F.col("body"), "video_pages")
    )
    usable = F.col("parsed.items").isNotNull() & ~has_error(F.col("body")) & is_json(F.col("body"))
    asked = F.transform(F.col("requested_ids"), lambda i: F.struct(i.alias("video_id"), F.lit(False).alias("returned")))
    given = F.transform(F.col("parsed.items"), lambda i: F.struct(i["id"].alias("video_id"), F.lit(True).alias("returned")))
    both = F.concat(F.coalesce(asked, F.array().cast("array<struct<video_id:string,returned:boolean>>")), given)
    return (
        parsed.select("captured_at", F.explode(F.when(usable, both)).alias("v"))
        .select("v.video_id", "captured_at", "v.returned").where(F.col("video_id").isNotNull())
    )


def video_items_raw(video_pages: DataFrame) -> DataFrame:
    """Items of usable video pages with the raw duration text (no conversion)."""
    items = page_items(video_pages.select("page_id", "run_id", "body"), "video_pages")
    return items.select("page_id", "run_id", F.col("item.contentDetails.duration").alias("duration_text"))


def parse_channel_pages(channel_pages: DataFrame) -> DataFrame:
    """One row per channel lookup with the channel returned by its first item, if any."""
    parsed = channel_pages.withColumn("parsed", parse_body(F.col("body"), "channel_pages"))
    usable = is_json(F.col("body")) & ~has_error(F.col("body"))
    first = F.when(usable, F.get(F.col("parsed.items"), 0))
    return parsed.select(
        "page_id", "run_id", "fetched_at", "request_id", "request_handle",
        first["id"].alias("channel_id"),
        first["snippet"]["title"].alias("channel_title"),
        first["snippet"]["customUrl"].alias("handle"),
        first["contentDetails"]["relatedPlaylists"]["uploads"].alias("uploads_playlist_id"),
    )


def parse_playlist_listing(playlist_pages: DataFrame) -> DataFrame:
    """Playlist listing items with their (page_no, item_index) location."""
    items = page_items(playlist_pages.select("channel_id", "page_no", "body"), "playlist_pages")
    return items.select(
        "channel_id", "page_no",
        F.col("item_index").cast("int").alias("item_index"),
        F.col("item.id").alias("playlist_id"),
        F.col("item.snippet.title").alias("playlist_name"),
    ).where(F.col("playlist_id").isNotNull())


def parse_playlist_item_listing(playlist_item_pages: DataFrame) -> DataFrame:
    """Every listed (playlist, video) occurrence with its (page_no, item_index).

    A page fetched twice (same playlist, page number and body) counts once; the
    pages are collapsed on a SHA-256 of the body after parsing, so the shuffle
    carries the parsed ids rather than whole bodies.
    """
    pages = playlist_item_pages.select(
        "playlist_id", "page_no", "body", F.sha2("body", 256).alias("body_sha")
    )
    listed = page_items(pages, "playlist_item_pages").select(
        "playlist_id", "page_no", "body_sha", "item_index", F.col("item.contentDetails").alias("d")
    ).dropDuplicates(["playlist_id", "page_no", "body_sha", "item_index"])
    return listed.select(
        "playlist_id", "page_no", F.col("item_index").cast("int").alias("item_index"),
        F.col("d.videoId").alias("video_id"),
        parse_instant(F.col("d.videoPublishedAt"), "videoPublishedAt").alias("video_published_at"),
    ).where(F.col("video_id").isNotNull())


def parse_search_listing(search_pages: DataFrame) -> DataFrame:
    """Video hits of search pages, one row per hit occurrence."""
    items = page_items(
        search_pages.select("run_id", "channel_id", "published_after", "body"), "search_pages"
    )
    return items.select(
        "run_id", "channel_id", "published_after", F.col("item.id.videoId").alias("video_id")
    ).where(F.col("video_id").isNotNull())
