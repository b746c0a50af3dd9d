"""Channels, playlists and memberships: who lists which video, and in what order.

"First playlist" depends on listing order, so the order is carried as data
(``playlist_pos`` and ``item_pos``) and never taken from row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions import handle_key, strip_whitespace
from reeltally.operators.ranking import row_number_within


def tracked_channel_list(tracked_channels: DataFrame) -> DataFrame:
    """Configured channels: trimmed, empty entries dropped, each once at its first position."""
    return (
        tracked_channels.select(strip_whitespace("entry").alias("channel_id"), "position")
        .where(F.col("channel_id") != "")
        .groupBy("channel_id")
        .agg(F.min("position").cast("int").alias("position"))
    )


def channel_directory(channels: DataFrame) -> DataFrame:
    """One row per returned channel from its newest lookup, with the number of lookups."""
    newest = F.max(
        F.struct("fetched_at", "channel_title", "handle", "uploads_playlist_id")
    )
    return (
        channels.where(F.col("channel_id").isNotNull())
        .groupBy("channel_id")
        .agg(newest.alias("n"), F.count_distinct("page_id").alias("lookups"))
        .select(
            "channel_id",
            F.col("n.channel_title").alias("channel_title"),
            F.col("n.handle").alias("handle"),
            F.col("n.uploads_playlist_id").alias("uploads_playlist_id"),
            F.col("lookups").cast("long").alias("lookups"),
        )
    )


def resolve_handles(channels: DataFrame) -> DataFrame:
    """Channel id per normalised handle; the newest lookup that returned a channel wins."""
    returned = F.when(
        F.col("channel_id").isNotNull(), F.struct("fetched_at", "channel_id")
    )
    return (
        channels.where(F.col("request_handle").isNotNull())
        .withColumn("handle_key", handle_key("request_handle"))
        .groupBy("handle_key")
        .agg(F.max(returned).alias("r"))
        .select("handle_key", F.col("r.channel_id").alias("channel_id"))
    )


def channel_titles_of_run(channels: DataFrame, run_id: int) -> DataFrame:
    """(channel_id, channel_name) from the run's lookups by id."""
    return (
        channels.where((F.col("run_id") == run_id) & F.col("request_id").isNotNull())
        .where(F.col("channel_id").isNotNull())
        .groupBy(F.col("request_id").alias("channel_id"))
        .agg(F.max(F.struct("fetched_at", "channel_title")).alias("t"))
        .select("channel_id", F.col("t.channel_title").alias("channel_name"))
    )


def parse_playlists(listing: DataFrame) -> DataFrame:
    """Playlists per channel in listing order; a repeated playlist keeps its first position."""
    first = (
        listing.groupBy("channel_id", "playlist_id")
        .agg(F.min(F.struct("page_no", "item_index", "playlist_name")).alias("f"))
        .select("channel_id", "playlist_id", "f.*")
    )
    order = [F.col("page_no"), F.col("item_index"), F.col("playlist_id")]
    ranked = row_number_within(first, ["channel_id"], order, "pos", bucket=F.col("page_no"))
    return ranked.select(
        "channel_id", "playlist_id", "playlist_name", F.col("pos").cast("int").alias("playlist_pos")
    )


def parse_playlist_items(listing: DataFrame) -> DataFrame:
    """One row per (playlist, video): position and publish time of its first listing.

    Positions count every listed occurrence in (page_no, item_index) order, from
    1, so a video listed twice keeps the position of its first listing and the
    later listing still takes a place.  Numbering uses ``row_number_within``
    with the listing page as the bucket, because an uploads playlist of a large
    channel can hold a large share of all videos.
    """
    positioned = row_number_within(
        listing, ["playlist_id"], [F.col("page_no"), F.col("item_index"), F.col("video_id")],
        "pos", bucket=F.col("page_no"),
    )
    return (
        positioned.groupBy("playlist_id", "video_id")
        .agg(F.min(F.struct("pos", "video_published_at")).alias("f"))
        .select(
            "playlist_id", "video_id", F.col("f.video_published_at").alias("video_published_at"),
            F.col("f.pos").alias("item_pos"),
        )
    )


def first_listings(listing: DataFrame) -> DataFrame:
    """One row per (playlist, video) with the publish time of its first listing.

    The same rows as ``parse_playlist_items`` without positions: one partial
    aggregate, for callers that only need membership.
    """
    return (
        listing.groupBy("playlist_id", "video_id")
        .agg(F.min(F.struct("page_no", "item_index", "video_published_at")).alias("f"))
        .select(
            "playlist_id", "video_id", F.col("f.video_published_at").alias("video_published_at")
        )
    )


def playlist_memberships(playlists: DataFrame, items: DataFrame) -> DataFrame:
    """Each channel playlist paired with every video it lists (uploads playlists excluded).

    ``item_pos`` is carried when ``items`` has it.
    """
    cols = ["channel_id", "playlist_id", "playlist_name", "playlist_pos", "video_id",
            "video_published_at"]
    if "item_pos" in items.columns:
        cols.append("item_pos")
    return playlists.join(items, "playlist_id").select(*cols)


def first_playlist(memberships: DataFrame) -> DataFrame:
    """Per (channel, video), the channel's own playlist with the smallest position."""
    return (
        memberships.groupBy("channel_id", "video_id")
        .agg(F.min(F.struct("playlist_pos", "playlist_id", "playlist_name")).alias("f"))
        .select(
            "channel_id", "video_id",
            F.col("f.playlist_id").alias("playlist_id"),
            F.col("f.playlist_name").alias("playlist_name"),
        )
    )


def playlist_map_since(memberships: DataFrame, marks: DataFrame) -> DataFrame:
    """First own playlist among memberships published at or after the channel's mark."""
    kept = memberships.join(marks.select("channel_id", "mark"), "channel_id").where(
        F.col("video_published_at") >= F.col("mark")
    )
    return first_playlist(kept)


def uploads_playlists(tracked: DataFrame, channels: DataFrame) -> DataFrame:
    """(channel_id, uploads_playlist_id) of each tracked channel, from lookups by id."""
    ups = (
        channels.where(F.col("request_id").isNotNull() & F.col("uploads_playlist_id").isNotNull())
        .groupBy(F.col("request_id").alias("channel_id"))
        .agg(F.max("uploads_playlist_id").alias("uploads_playlist_id"))
    )
    return tracked.select("channel_id").join(ups, "channel_id")


def parse_uploads(tracked: DataFrame, channels: DataFrame, items: DataFrame) -> DataFrame:
    """Every video listed in each tracked channel's uploads playlist, no date limit."""
    ups = uploads_playlists(tracked, channels)
    cols = ["channel_id", "video_id", "video_published_at"]
    if "item_pos" in items.columns:
        cols.append("item_pos")
    return ups.join(items, ups.uploads_playlist_id == items.playlist_id).select(*cols)


def missing_videos(uploads: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Uploads whose video has no snapshot on any date under any channel."""
    known = snapshots.select("video_id").distinct()
    return uploads.join(known, "video_id", "left_anti").select(
        "channel_id", "video_id", "video_published_at"
    )


def foreign_playlist_videos(memberships: DataFrame, latest: DataFrame) -> DataFrame:
    """Listings of stored videos in playlists of a channel other than their own."""
    own = latest.select("video_id", F.col("channel_id").alias("own_channel_id"))
    return (
        memberships.join(own, "video_id")
        .where(F.col("channel_id") != F.col("own_channel_id"))
        .select(
            "video_id", "playlist_id", "own_channel_id",
            F.col("channel_id").alias("playlist_channel_id"),
        )
    )


def unattributed_listed_videos(latest: DataFrame, first: DataFrame) -> DataFrame:
    """Videos whose latest row has no playlist although an own playlist lists them now."""
    return (
        latest.where(F.col("playlist_id").isNull())
        .select("video_id", "channel_id")
        .join(first, ["channel_id", "video_id"])
        .select("video_id", "channel_id", "playlist_id", "playlist_name")
    )


def uploads_head(directory: DataFrame, listing: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` uploads of each known channel's uploads playlist.

    Positions are those of ``parse_playlist_items``.  Only the first ``n``
    listings of a playlist are numbered, and each task passes on no more.
    """
    ups = directory.where(F.col("uploads_playlist_id").isNotNull()).select(
        "channel_id", F.col("uploads_playlist_id").alias("playlist_id")
    )
    order = Window.partitionBy("playlist_id").orderBy("page_no", "item_index", "video_id")
    head = (
        listing.withColumn("item_pos", F.row_number().over(order).cast("long")).where(F.col("item_pos") <= n)
        .groupBy("playlist_id", "video_id").agg(F.min(F.struct("item_pos", "video_published_at")).alias("f"))
        .select("playlist_id", "video_id", "f.*")
    )
    return ups.join(head, "playlist_id").select("channel_id", "item_pos", "video_id", "video_published_at")


def gone_videos(answers: DataFrame) -> DataFrame:
    """Ids that the newest page asked for them, or a later one, did not return.

    ``answers`` has video_id, captured_at and returned, as in ``asked_and_returned``.
    """
    asked, given = (F.max(F.when(F.col("returned") == r, F.col("captured_at"))) for r in (False, True))
    last = answers.groupBy("video_id").agg(asked.alias("asked"), given.alias("given"))
    return last.where(F.col("given").isNull() | (F.col("given") < F.col("asked"))).select("video_id")
