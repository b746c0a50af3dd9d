"""The rows each job stages: ingest, refresh and backfill batches.

Each batch is computed from the snapshot table as it stands when the job runs,
so jobs run in sequence see each other's rows.  Capture time comes from the
page's ``captured_at``, never from the wall clock, so a rerun stages the same
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions import capture_date
from reeltally.operators import catalog, history
from reeltally.operators.runs import Run
from reeltally.operators.snapshots import first_per_group
from reeltally.plans import views
from reeltally.schemas import SNAPSHOT_COLUMNS
from reeltally.sources.tables import Landing


def snapshot_rows(rows: DataFrame) -> DataFrame:
    """Project joined item rows to the snapshot row."""
    return rows.withColumn("data_capture_timestamp_utc", F.col("captured_at")).withColumn(
        "data_capture_date", capture_date("captured_at")
    ).select(*SNAPSHOT_COLUMNS)


def _one_per_video(rows: DataFrame) -> DataFrame:
    """A video found under several tracked channels keeps the first of them by id."""
    return first_per_group(rows, ["video_id"], [F.col("channel_id").asc(), F.col("captured_at").desc()])


def _named(rows: DataFrame, names: DataFrame) -> DataFrame:
    """Attach the run's channel title; a channel without a lookup fails the job."""
    missing = F.concat(
        F.lit("no channel page in the run for tracked channel "), F.col("channel_id")
    )
    return rows.join(names, "channel_id", "left").withColumn(
        "channel_name",
        F.coalesce(F.col("channel_name"), F.raise_error(missing).cast("string")),
    )


def marks(landing: Landing, snapshots: DataFrame, run: Run,
          tracked: DataFrame | None = None) -> DataFrame:
    """Per tracked channel, its high-water mark at the run's clock."""
    tracked = views.tracked(landing) if tracked is None else tracked
    return history.channel_marks(tracked, snapshots, run.as_of)


def _found(landing: Landing, run: Run, m: DataFrame, items: DataFrame) -> DataFrame:
    """Run search hits of tracked channels whose item is published at or after the mark."""
    hits = views.search_hits(landing).where(F.col("run_id") == run.run_id)
    return (
        hits.select("channel_id", "video_id")
        .join(m.select("channel_id", "mark"), "channel_id")
        .join(items, "video_id")
        .where(F.col("published_at") >= F.col("mark"))
    )


def new_videos(landing: Landing, snapshots: DataFrame, run: Run) -> DataFrame:
    """Search hits of the run for tracked channels published at or after the mark."""
    items = views.run_video_items(landing, run.run_id).select("video_id", "published_at")
    return _found(landing, run, marks(landing, snapshots, run), items).select(
        "channel_id", "video_id", "published_at",
        (F.col("published_at") > F.col("mark")).alias("strictly_after"),
    )


def ingest_playlist_map(landing: Landing, snapshots: DataFrame, run: Run,
                        m: DataFrame | None = None, only: DataFrame | None = None) -> DataFrame:
    """First own playlist among memberships published at or after the channel's mark.

    ``only`` restricts the map to some videos before anything is grouped.
    """
    m = marks(landing, snapshots, run) if m is None else m
    members = views.memberships(landing, views.playlist_items(landing, positions=False, only=only))
    return catalog.playlist_map_since(members, m)


def ingest_batch(landing: Landing, snapshots: DataFrame, run: Run) -> DataFrame:
    """One row per new video of a tracked channel, with ingest's playlist attribution."""
    m = marks(landing, snapshots, run)
    items = views.run_video_items(landing, run.run_id).drop("channel_id", "channel_name")
    found = _found(landing, run, m, items).drop("mark")
    names = catalog.channel_titles_of_run(views.channels(landing), run.run_id)
    pl = ingest_playlist_map(landing, snapshots, run, m, only=items)
    rows = _named(_one_per_video(found), names).join(pl, ["channel_id", "video_id"], "left")
    return snapshot_rows(rows)


def refresh_candidates(snapshots: DataFrame, run: Run) -> DataFrame:
    return history.refresh_candidates(history.published_within(snapshots, run.as_of))


def refresh_batch(landing: Landing, snapshots: DataFrame, run: Run) -> DataFrame:
    """Fresh counters for each candidate the run returned; playlists carried over."""
    cands = refresh_candidates(snapshots, run).drop("channel_id")
    items = views.run_video_items(landing, run.run_id)
    return snapshot_rows(items.join(cands, "video_id"))


def missing_videos(
    landing: Landing, snapshots: DataFrame, items: DataFrame | None = None
) -> DataFrame:
    items = views.playlist_items(landing, positions=False) if items is None else items
    return catalog.missing_videos(views.uploads(landing, items), snapshots)


def backfill_batch(landing: Landing, snapshots: DataFrame, run: Run) -> DataFrame:
    """One row per upload of a tracked channel that has no snapshot on any date."""
    items = views.playlist_items(landing, positions=False)
    missing = missing_videos(landing, snapshots, items).select("channel_id", "video_id")
    details = views.run_video_items(landing, run.run_id).drop("channel_id", "channel_name")
    names = catalog.channel_titles_of_run(views.channels(landing), run.run_id)
    listed = views.playlist_items(landing, positions=False, only=details)
    first = catalog.first_playlist(views.memberships(landing, listed))
    rows = _one_per_video(missing.join(details, "video_id"))
    rows = _named(rows, names).join(first, ["channel_id", "video_id"], "left")
    return snapshot_rows(rows)


def ingest_channel_summary(landing: Landing, snapshots: DataFrame, run: Run) -> DataFrame:
    """Per tracked channel: playlists, mapped videos, search hits, new videos, history flag."""
    m = marks(landing, snapshots, run)
    items = views.run_video_items(landing, run.run_id).select("video_id", "published_at")

    def per_channel(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("channel_id").agg(F.count(F.lit(1)).alias(name))

    parts = [
        per_channel(views.playlists(landing), "playlists"),
        per_channel(ingest_playlist_map(landing, snapshots, run, m), "mapped_videos"),
        per_channel(views.search_hits(landing).where(F.col("run_id") == run.run_id), "search_hits"),
        per_channel(_found(landing, run, m, items), "new_videos"),
    ]
    out = m.select("channel_id", "from_history")
    for part in parts:
        out = out.join(part, "channel_id", "left")
    counts = ["playlists", "mapped_videos", "search_hits", "new_videos"]
    return out.select(
        "channel_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
        "from_history",
    )


def backfill_coverage(landing: Landing, snapshots: DataFrame) -> DataFrame:
    """Per tracked channel: uploads listed, already stored and missing."""
    ups = views.uploads(landing, views.playlist_items(landing, positions=False))
    known = snapshots.select("video_id").distinct().withColumn("_stored", F.lit(1))
    per = (
        ups.join(known, "video_id", "left")
        .groupBy("channel_id")
        .agg(
            F.count(F.lit(1)).alias("uploads"),
            F.count("_stored").alias("stored"),
        )
    )
    return (
        views.tracked(landing)
        .select("channel_id")
        .join(per, "channel_id", "left")
        .select(
            "channel_id",
            F.coalesce("uploads", F.lit(0)).cast("long").alias("uploads"),
            F.coalesce("stored", F.lit(0)).cast("long").alias("stored"),
            (F.coalesce("uploads", F.lit(0)) - F.coalesce("stored", F.lit(0)))
            .cast("long")
            .alias("missing"),
        )
    )
