"""Job runs: picking a run, and what each run landed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.sources.pages import PAGE_SOURCES, usable_pages


@dataclass(frozen=True)
class Run:
    """One job run.  ``started_micros`` is the run clock in UTC microseconds."""

    run_id: int
    job: str
    started_micros: int
    status: str | None

    @property
    def as_of(self) -> Column:
        """The run clock as a timestamp literal, independent of the Python time zone."""
        return F.timestamp_micros(F.lit(self.started_micros))


def latest_run(fetch_runs: DataFrame, job: str) -> Run | None:
    """The run of ``job`` with the greatest start time, whatever its status."""
    row = (
        fetch_runs.where(F.col("job") == job)
        .select("run_id", "job", F.unix_micros("started_at").alias("us"), "status")
        .orderBy(F.col("us").desc(), F.col("run_id").desc())
        .first()
    )
    if row is None:
        return None
    return Run(int(row["run_id"]), row["job"], int(row["us"]), row["status"])


def require_run(fetch_runs: DataFrame, job: str) -> Run:
    run = latest_run(fetch_runs, job)
    if run is None:
        raise ValueError(f"no '{job}' run in fetch_runs")
    return run


def landed_page_ids(landing) -> DataFrame:
    """(source, page_id, run_id) of every landed page, redeliveries collapsed."""
    parts = [
        landing.table(s).select(F.lit(s).alias("source"), "page_id", "run_id")
        for s in PAGE_SOURCES
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()


def pages_of_unusable_runs(landing) -> DataFrame:
    """Pages whose run is unknown, failed or still running."""
    runs = landing.fetch_runs.select("run_id", "status", F.lit(True).alias("_known"))
    status = (
        F.when(F.col("_known").isNull(), "unknown")
        .when(F.col("status").isNull(), "running")
        .when(F.col("status") == "failed", "failed")
    )
    return (
        landed_page_ids(landing)
        .join(runs, "run_id", "left")
        .withColumn("run_status", status)
        .where(F.col("run_status").isNotNull())
        .select("source", "page_id", "run_id", "run_status")
    )


def run_summary(landing, quarantine: DataFrame, video_items: DataFrame) -> DataFrame:
    """Per run: pages landed, listing pages, unusable pages, items and distinct videos."""
    pages = landed_page_ids(landing)
    video = (
        pages.where(F.col("source") == "video_pages")
        .groupBy("run_id").agg(F.count(F.lit(1)).alias("video_pages_landed"))
    )
    listing = (
        pages.where(F.col("source") != "video_pages")
        .select("run_id", "page_id").distinct()
        .groupBy("run_id").agg(F.count(F.lit(1)).alias("listing_pages"))
    )
    bad = quarantine.groupBy("run_id").agg(F.count(F.lit(1)).alias("bad_pages"))
    per_video = video_items.groupBy("run_id", "video_id").agg(F.count(F.lit(1)).alias("n"))
    items = per_video.groupBy("run_id").agg(
        F.sum("n").alias("items"), F.count(F.lit(1)).alias("videos")
    )
    out = landing.fetch_runs.select("run_id", "job", "started_at", "status")
    for part in (video, listing, bad, items):
        out = out.join(part, "run_id", "left")
    counts = ["video_pages_landed", "listing_pages", "bad_pages", "items", "videos"]
    return out.select(
        "run_id", "job", "started_at", "status",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
    )


def run_durations(fetch_runs: DataFrame, run_ends: DataFrame) -> DataFrame:
    """How long each run took; one without an end has stalled if a run of its job started later."""
    newest = fetch_runs.groupBy("job").agg(F.max("started_at").alias("newest"))
    taken = F.floor((F.unix_micros("finished_at") - F.unix_micros("started_at")) / 1_000_000)
    state = F.when(F.col("finished_at").isNotNull(), "finished").when(F.col("started_at") < F.col("newest"), "stalled")
    return fetch_runs.join(run_ends, "run_id", "left").join(newest, "job").select(
        "run_id", "job", "started_at", "finished_at", taken.cast("long").alias("duration_seconds"),
        state.otherwise("running").alias("state"),
    )


def refresh_coverage(
    fetch_runs: DataFrame, video_pages: DataFrame, video_items: DataFrame
) -> DataFrame:
    """Per refresh run: ids requested by usable pages, returned, not returned, zero-view items.

    A falling share of returned ids points at deleted videos or quota trouble; zero
    views on a returned item usually means a hidden counter.
    """
    usable = usable_pages(video_pages.select("page_id", "run_id", "requested_ids", "body"))
    requested = usable.select("run_id", F.explode("requested_ids").alias("video_id")).distinct()
    returned = video_items.select("run_id", "video_id", "view_count")
    per_video = requested.join(
        returned.groupBy("run_id", "video_id").agg(F.max("view_count").alias("views")),
        ["run_id", "video_id"], "left",
    )
    counts = per_video.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requested"),
        F.count("views").alias("returned"),
        F.count(F.when(F.col("views") == 0, 1)).alias("returned_zero_views"),
    )
    runs = fetch_runs.where(F.col("job") == "refresh").select("run_id", "started_at", "status")
    return runs.join(counts, "run_id", "left").select(
        "run_id", "started_at", "status",
        F.coalesce("requested", F.lit(0)).cast("long").alias("requested"),
        F.coalesce("returned", F.lit(0)).cast("long").alias("returned"),
        (F.coalesce("requested", F.lit(0)) - F.coalesce("returned", F.lit(0)))
        .cast("long")
        .alias("not_returned"),
        F.coalesce("returned_zero_views", F.lit(0)).cast("long").alias("returned_zero_views"),
    )
