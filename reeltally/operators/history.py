"""What the snapshot table says about itself: marks, candidates, sizes and gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions import format_instant, lookback
from reeltally.operators.snapshots import latest_snapshot_per_video
from reeltally.schemas import SNAPSHOT_COLUMNS, SNAPSHOT_KEY

# A channel with no stored rows looks back this many hours.
FALLBACK_HOURS = 24
# Refresh re-captures videos published within this many days.
REFRESH_HORIZON_DAYS = 28


def channel_marks(tracked: DataFrame, snapshots: DataFrame, as_of: Column) -> DataFrame:
    """Per tracked channel: the newest stored publish time, else ``as_of`` minus 24 hours.

    ``as_of`` is the ingest run's clock as a timestamp literal.
    """
    newest = snapshots.groupBy("channel_id").agg(F.max("published_at").alias("_newest"))
    fallback = lookback(as_of, hours=FALLBACK_HOURS)
    return (
        tracked.select("channel_id", "position")
        .join(newest, "channel_id", "left")
        .select(
            "channel_id",
            "position",
            F.coalesce("_newest", fallback).alias("mark"),
            F.col("_newest").isNotNull().alias("from_history"),
        )
        .withColumn("mark_text", format_instant("mark"))
    )


def published_within(
    snapshots: DataFrame, as_of: Column, days: int = REFRESH_HORIZON_DAYS
) -> DataFrame:
    """Rows published at or after ``as_of`` minus ``days``; no upper bound."""
    return snapshots.where(F.col("published_at") >= lookback(as_of, days=days))


def refresh_candidates(recent: DataFrame) -> DataFrame:
    """Per video, playlist (and channel) of its latest row among ``recent`` rows.

    The horizon filter is applied before choosing the latest row; a NULL
    playlist on the latest row stays NULL.
    """
    return latest_snapshot_per_video(recent).select(
        "video_id", "playlist_id", "playlist_name", "channel_id"
    )


def known_video_ids(snapshots: DataFrame) -> DataFrame:
    return snapshots.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("data_capture_date").alias("first_capture_date"),
        F.max("data_capture_date").alias("last_capture_date"),
    )


def snapshot_count(snapshots: DataFrame) -> DataFrame:
    """Rows, distinct keys, videos and capture dates, each from its own partial aggregate."""
    per_key = snapshots.groupBy(*SNAPSHOT_KEY).agg(F.count(F.lit(1)).alias("n"))
    per_video = per_key.groupBy("video_id").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("keys")
    )
    sizes = per_video.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("total_rows"),
        F.coalesce(F.sum("keys"), F.lit(0)).alias("distinct_keys"),
        F.count(F.lit(1)).alias("videos"),
        F.lit(0).alias("capture_dates"),
    )
    dates = snapshots.select("data_capture_date").distinct().agg(
        F.lit(0).alias("total_rows"), F.lit(0).alias("distinct_keys"),
        F.lit(0).alias("videos"), F.count(F.lit(1)).alias("capture_dates"),
    )
    both = sizes.unionByName(dates)
    return both.agg(
        *[
            F.sum(c).cast("long").alias(c)
            for c in ["total_rows", "distinct_keys", "videos", "capture_dates"]
        ]
    )


def duplicate_keys_report(snapshots: DataFrame) -> DataFrame:
    """Keys stored more than once: copies, distinct full rows and distinct capture times.

    Repeated keys are found first, so only their rows are compared in full.
    """
    repeated = snapshots.groupBy(*SNAPSHOT_KEY).count().where("count > 1").select(*SNAPSHOT_KEY)
    snapshots = snapshots.join(repeated, SNAPSHOT_KEY, "left_semi")
    per_row = snapshots.groupBy(*SNAPSHOT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_ts = per_row.groupBy(*SNAPSHOT_KEY, "data_capture_timestamp_utc").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("rows")
    )
    return (
        per_ts.groupBy(*SNAPSHOT_KEY)
        .agg(
            F.sum("n").cast("long").alias("copies"),
            F.sum("rows").cast("long").alias("distinct_rows"),
            F.count(F.lit(1)).cast("long").alias("distinct_timestamps"),
        )
        .where(F.col("copies") >= 2)
    )


def capture_gaps(snapshots: DataFrame) -> DataFrame:
    """Dates strictly inside a video's capture span that have no row of it."""
    days = snapshots.select("video_id", "data_capture_date").distinct()
    w = Window.partitionBy("video_id").orderBy("data_capture_date")
    with_prev = days.withColumn("_prev", F.lag("data_capture_date").over(w))
    gaps = with_prev.where(F.datediff("data_capture_date", "_prev") > 1)
    return gaps.select(
        "video_id",
        F.explode(
            F.sequence(F.date_add("_prev", 1), F.date_sub("data_capture_date", 1))
        ).alias("missing_date"),
    )


def late_published_missed(missing: DataFrame, marks: DataFrame) -> DataFrame:
    """Missing uploads published before their channel's stored mark."""
    hist = marks.where(F.col("from_history")).select("channel_id", "mark")
    return (
        missing.join(hist, "channel_id")
        .where(F.col("video_published_at") < F.col("mark"))
        .select("channel_id", "video_id", "video_published_at", "mark")
    )


def tracked_without_history(marks: DataFrame) -> DataFrame:
    return marks.where(~F.col("from_history")).select("channel_id", "position", "mark")


def refreshed_untracked_channels(candidates: DataFrame, tracked: DataFrame) -> DataFrame:
    """Channels of refresh candidates that are no longer tracked, with candidate counts."""
    return (
        candidates.join(tracked.select("channel_id"), "channel_id", "left_anti")
        .groupBy("channel_id")
        .agg(F.count(F.lit(1)).cast("long").alias("candidates"))
    )


def search_mark_check(search_pages: DataFrame, run_id: int, marks: DataFrame) -> DataFrame:
    """Marks sent by the run's searches against the marks the table implies."""
    sent = (
        search_pages.where(F.col("run_id") == run_id)
        .select("channel_id", "published_after")
        .distinct()
    )
    return sent.join(marks.select("channel_id", "mark_text"), "channel_id").select(
        "channel_id",
        "published_after",
        F.col("mark_text").alias("expected"),
        (F.col("published_after") == F.col("mark_text")).alias("matches"),
    )
