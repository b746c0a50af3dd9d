"""Parsed views of the landing area shared by the queries and jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.operators import catalog
from reeltally.operators.snapshots import first_per_group
from reeltally.sources import pages
from reeltally.sources.tables import Landing


def tracked(landing: Landing) -> DataFrame:
    return catalog.tracked_channel_list(landing.tracked_channels)


def channels(landing: Landing) -> DataFrame:
    return pages.parse_channel_pages(landing.channel_pages)


def playlists(landing: Landing) -> DataFrame:
    return catalog.parse_playlists(pages.parse_playlist_listing(landing.playlist_pages))


def playlist_items(landing: Landing, positions: bool = True, only: DataFrame | None = None) -> DataFrame:
    """Listed (playlist, video) pairs; ``positions=False`` skips the numbering.

    ``only`` names the videos whose listings are wanted; positions need all of them.
    """
    listing = pages.parse_playlist_item_listing(landing.playlist_item_pages)
    if only is not None:
        listing = listing.join(only.select("video_id").distinct(), "video_id", "left_semi")
    if positions:
        return catalog.parse_playlist_items(listing)
    return catalog.first_listings(listing)


def memberships(landing: Landing, items: DataFrame | None = None) -> DataFrame:
    items = playlist_items(landing) if items is None else items
    return catalog.playlist_memberships(playlists(landing), items)


def video_items(landing: Landing, run_id: int | None = None) -> DataFrame:
    vp = landing.video_pages
    if run_id is not None:
        vp = vp.where(F.col("run_id") == run_id)
    return pages.parse_video_pages(vp)


def run_video_items(landing: Landing, run_id: int) -> DataFrame:
    """One item per video among the run's usable video pages (newest capture)."""
    items = video_items(landing, run_id)
    order = [F.col("captured_at").desc(), F.col("page_id").desc(), F.col("item_index").desc()]
    return first_per_group(items, ["video_id"], order)


def search_hits(landing: Landing) -> DataFrame:
    """Distinct video hits per (run, channel) with the smallest mark sent."""
    sp = landing.search_pages
    marks_sent = sp.groupBy("run_id", "channel_id").agg(
        F.min("published_after").alias("published_after")
    )
    hits = pages.parse_search_listing(sp).select("run_id", "channel_id", "video_id").distinct()
    return hits.join(marks_sent, ["run_id", "channel_id"]).select(
        "run_id", "channel_id", "video_id", "published_after"
    )


def directory(landing: Landing) -> DataFrame:
    return catalog.channel_directory(channels(landing))


def uploads(landing: Landing, items: DataFrame | None = None,
            tracked_channels: DataFrame | None = None) -> DataFrame:
    items = playlist_items(landing) if items is None else items
    tracked_channels = tracked(landing) if tracked_channels is None else tracked_channels
    return catalog.parse_uploads(tracked_channels, channels(landing), items)
