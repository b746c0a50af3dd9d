"""The jobs that write the snapshot table.

* ``ingest_daily``: today's snapshot of every new video of the tracked channels,
  upserted on (video_id, data_capture_date).
* ``refresh_recent``: fresh counters for every stored video published in the
  last 28 days, upserted the same way (a second run on one day replaces the
  first run's rows).
* ``backfill_missing``: de-duplicates the table, then appends one snapshot for
  every upload that has no row on any date.
* ``compact_snapshots``: replaces the table by its de-duplicated self.
* ``merge_landed_pages``: folds every landed video-details page in, keeping the
  newest capture per key.
* ``remove_gone_videos``: deletes all rows of videos that the source no longer returns.
* ``restore_snapshots``: puts the table back as it was at a moment, by its change log.
* ``restore_and_replay``: restores the table and folds in everything captured since.
* ``reattribute_playlists``: corrects stored playlists by today's listings.
* ``publish_dashboard``: replaces the table behind the dashboard.
* ``daily_cycle``: ingest, refresh and backfill in order on one table.

Each job stages its batch under its own per-run folder, rewrites only the
capture dates the batch touches, writes nothing to the table when the batch is
empty, and returns a scan of the table afterwards.
"""

from __future__ import annotations

import logging
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions import parse_instant
from reeltally.operators import catalog
from reeltally.operators.changes import undo_changes
from reeltally.operators.merge import fold_newest, one_row_per_key, upsert
from reeltally.operators.metrics import dashboard_rows
from reeltally.operators.runs import Run, require_run
from reeltally.operators.snapshots import (
    STORED_ORDER, by_key_ranges, dedupe_daily, first_per_group, latest_snapshot_per_video, newest_first,
)
from reeltally.plans import batches, views
from reeltally.plans.table import SnapshotTable, batch_dates, replace_table
from reeltally.schemas import SNAPSHOT_KEY
from reeltally.session import checkpoint_root
from reeltally.sources import pages
from reeltally.sources.tables import Landing, stored_snapshots

log = logging.getLogger(__name__)

PLAYLIST = ["playlist_id", "playlist_name"]


def _run_folder(spark, staging_root: str | None, job: str, run: Run | None) -> str:
    """A fresh folder for one run's staged rows, under the shared staging root.

    Without an explicit root, staging goes under the session's
    ``spark.checkpoint.dir``, which a cluster points at shared storage.
    """
    root = staging_root or f"{checkpoint_root(spark)}/staging"
    run_part = run.run_id if run is not None else "all"
    return f"{root.rstrip('/')}/{job}-{run_part}-{uuid.uuid4().hex[:12]}"


def _merge(table: SnapshotTable, batch: DataFrame, folder: str, rule: str) -> int:
    """Stage ``batch``, then rewrite the dates it touches under ``rule``.

    Returns the number of staged batch rows; 0 means the table was not written.
    """
    staged, n = table.stage(one_row_per_key(batch), f"{folder}/batch")
    if n == 0:
        return 0
    dates = batch_dates(staged)
    if rule == "upsert":
        merged = upsert(table.read_dates(dates), staged)
    else:
        merged = fold_newest(table.read_dates(dates, marked=True), staged)
    table.change(replace=merged, ranged=rule == "fold")
    return n


def check_channel_pages(landing: Landing, run: Run) -> None:
    """Fail before any write when a tracked channel has no lookup in the run."""
    names = catalog.channel_titles_of_run(views.channels(landing), run.run_id)
    lacking = views.tracked(landing).join(names, "channel_id", "left_anti")
    first = lacking.select("channel_id").first()
    if first is not None:
        raise ValueError(
            f"tracked channel {first['channel_id']} has no channel page in run {run.run_id}"
        )


def ingest_daily(
    landing: Landing, table_path: str, staging_root: str | None = None, run: Run | None = None
) -> DataFrame:
    run = run or require_run(landing.fetch_runs, "ingest")
    table = SnapshotTable(landing.spark, table_path)
    check_channel_pages(landing, run)
    batch = batches.ingest_batch(landing, table.read(), run)
    n = _merge(table, batch, _run_folder(landing.spark, staging_root, "ingest", run), "upsert")
    log.info("ingest run %s: %d rows merged", run.run_id, n)
    return table.read()


def refresh_recent(
    landing: Landing, table_path: str, staging_root: str | None = None, run: Run | None = None
) -> DataFrame:
    run = run or require_run(landing.fetch_runs, "refresh")
    table = SnapshotTable(landing.spark, table_path)
    batch = batches.refresh_batch(landing, table.read(), run)
    n = _merge(table, batch, _run_folder(landing.spark, staging_root, "refresh", run), "upsert")
    log.info("refresh run %s: %d rows merged", run.run_id, n)
    return table.read()


def compacted(table: SnapshotTable) -> DataFrame | None:
    """De-duplicated rows of the capture dates that hold a key more than once, or None.

    They lie ``by_key_ranges``: one shuffle serves the choice and the writing.
    """
    repeated = table.read().groupBy(*SNAPSHOT_KEY).count().where("count > 1")
    dates = batch_dates(repeated)
    return first_per_group(by_key_ranges(table.read_dates(dates)), STORED_ORDER, newest_first()) if dates else None


def backfill_missing(
    landing: Landing, table_path: str, staging_root: str | None = None, run: Run | None = None
) -> DataFrame:
    run = run or require_run(landing.fetch_runs, "backfill")
    table = SnapshotTable(landing.spark, table_path)
    folder = _run_folder(landing.spark, staging_root, "backfill", run)
    batch = batches.backfill_batch(landing, table.read(), run)
    staged, n = table.stage(one_row_per_key(batch), f"{folder}/batch")
    if n == 0:
        log.info("backfill run %s: nothing missing", run.run_id)
        return table.read()
    table.change(replace=compacted(table), append=staged, ranged=True)
    log.info("backfill run %s: %d rows appended, %d rows in the table", run.run_id, n, table.count())
    return table.read()


def compact_snapshots(spark, table_path: str) -> DataFrame:
    """Remove repeated rows; only capture dates that hold any are written."""
    table = SnapshotTable(spark, table_path)
    rows = compacted(table)
    if rows is not None:
        table.change(replace=rows, ranged=True)
    return table.read()


def latest_playlists(stored: DataFrame, ids: DataFrame) -> DataFrame:
    """Playlist of the latest stored row of each video in ``ids``.

    Two passes keep the table scan narrow: first the newest capture time per
    video from three columns only, and the capture dates holding rows with that
    time (bounded by the calendar); then full rows from just those date
    partitions, where the usual tie rule picks the latest row.
    """
    keyed = stored.select("video_id", "data_capture_timestamp_utc", "data_capture_date").join(
        ids, "video_id", "left_semi"
    )
    newest = keyed.groupBy("video_id").agg(
        F.max("data_capture_timestamp_utc").alias("data_capture_timestamp_utc")
    )
    at_newest = keyed.join(newest, ["video_id", "data_capture_timestamp_utc"], "left_semi")
    dates = batch_dates(at_newest)
    if not dates:
        return stored.select("video_id", "playlist_id", "playlist_name").limit(0)
    rows = stored.where(F.col("data_capture_date").isin(dates)).join(
        newest, ["video_id", "data_capture_timestamp_utc"], "left_semi"
    )
    return latest_snapshot_per_video(rows).select("video_id", "playlist_id", "playlist_name")


def landed_page_rows(items: DataFrame, stored: DataFrame) -> DataFrame:
    """Snapshot rows from parsed video items; playlists from each video's latest stored row."""
    playlists = latest_playlists(stored, items.select("video_id").distinct())
    return batches.snapshot_rows(items.join(playlists, "video_id", "left"))


def quarantine_video_pages(video_pages: DataFrame, path: str) -> None:
    """Keep unusable pages apart from the parsed tables, in a fresh folder under ``path``.

    Reruns add folders rather than replacing any; readers collapse repeats by
    (source, page_id).
    """
    bad = pages.quarantined_pages(video_pages, "video_pages")
    bad.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/run-{uuid.uuid4().hex[:12]}")


def merge_landed_pages(landing: Landing, table_path: str, staging_root: str | None,
                       quarantine_path: str) -> DataFrame:
    table = SnapshotTable(landing.spark, table_path)
    folder = _run_folder(landing.spark, staging_root, "landed", None)
    quarantine_video_pages(landing.video_pages, quarantine_path)
    # Written once: the playlist lookup and the batch both read the items.
    parsed = pages.parse_video_pages(landing.video_pages)
    parsed.write.mode("errorifexists").parquet(f"{folder}/items")
    items = landing.spark.read.schema(parsed.schema).parquet(f"{folder}/items")
    rows = landed_page_rows(items, table.read())
    n = _merge(table, rows, folder, "fold")
    log.info("landed pages: %d keys folded", n)
    return table.read()


def remove_gone_videos(landing: Landing, table_path: str, staging_root: str | None = None) -> DataFrame:
    """Delete every row of videos that the newest reply about them did not return.

    Only capture dates with such rows are written, and nothing if there are none.
    """
    table = SnapshotTable(landing.spark, table_path)
    folder = _run_folder(landing.spark, staging_root, "gone", None)
    # Written once: finding the dates and removing the rows both read the ids.
    catalog.gone_videos(pages.asked_and_returned(landing.video_pages)).write.mode("errorifexists").parquet(f"{folder}/ids")
    gone = landing.spark.read.schema("video_id string").parquet(f"{folder}/ids")
    dates = batch_dates(table.read(marked=True).join(gone, "video_id", "left_semi"))
    if dates:
        table.change(replace=table.read_dates(dates, marked=True).join(gone, "video_id", "left_anti"), emptied=dates)
    log.info("gone videos: %d capture dates rewritten", len(dates))
    return table.read()


def _instant(moment: datetime) -> Column:
    return F.lit(moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc))


def _restored(landing: Landing, restore_at: datetime) -> tuple[list, DataFrame]:
    """Capture dates that later changes touched, and their rows as they were."""
    later = landing.table("snapshot_changes").where(F.col("changed_at") > _instant(restore_at))
    dates = batch_dates(later)
    stored = stored_snapshots(landing.spark, landing.snapshot_export_path).where(F.col("data_capture_date").isin(dates))
    return dates, undo_changes(stored, later).withColumn("published_at", parse_instant("published_at", "published_at"))


def restore_snapshots(landing: Landing, table_path: str, restore_at: datetime) -> DataFrame:
    """Undo every logged change later than ``restore_at`` (in UTC if it names no zone).

    The table must hold what the export in the landing area holds; the log tells
    rows apart by their stored text, which only the export keeps.  Only capture
    dates that later changes touched are read and written, in one step.
    """
    table = SnapshotTable(landing.spark, table_path)
    dates, rows = _restored(landing, restore_at)
    if dates:
        table.change(replace=rows, emptied=dates, ranged=True)
    log.info("restored to %s: %d capture dates rewritten", restore_at, len(dates))
    return table.read()


def restore_and_replay(
    landing: Landing, table_path: str, restore_at: datetime, staging_root: str | None, quarantine_path: str
) -> DataFrame:
    """Restore the table, then fold in every landed page captured since, in one switch.

    Videos without a restored row get their playlist from today's listings.  The
    same conditions hold as for ``restore_snapshots``.
    """
    spark, table = landing.spark, SnapshotTable(landing.spark, table_path)
    folder = _run_folder(spark, staging_root, "replay", None)
    quarantine_video_pages(landing.video_pages, quarantine_path)
    touched, rows = _restored(landing, restore_at)
    restored, parts = table.prepare(rows, ranged=True)
    whole = table.read().where(~F.col("data_capture_date").isin(touched)).unionByName(restored)
    parsed = pages.parse_video_pages(landing.video_pages.where(F.col("captured_at") > _instant(restore_at)))
    parsed.write.mode("errorifexists").parquet(f"{folder}/items")
    items = spark.read.schema(parsed.schema).parquet(f"{folder}/items")
    known = latest_playlists(whole, items.select("video_id").distinct()).withColumn("stored", F.lit(True))
    listed = catalog.first_playlist(views.memberships(landing, views.playlist_items(landing, positions=False, only=items)))
    listed = listed.select("channel_id", "video_id", *[F.col(c).alias(f"listed_{c}") for c in PLAYLIST])
    found = items.join(known, "video_id", "left").join(listed, ["channel_id", "video_id"], "left")
    old = F.col("stored").isNotNull()
    found = found.withColumns({c: F.when(old, F.col(c)).otherwise(F.col(f"listed_{c}")) for c in PLAYLIST})
    batch, _ = table.stage(one_row_per_key(batches.snapshot_rows(found)), f"{folder}/batch")
    # Dates without a captured row take the restored files as they are.
    fresh = batch_dates(batch)
    if touched or fresh:
        folded = fold_newest(whole.where(F.col("data_capture_date").isin(fresh)), batch) if fresh else None
        table.change(replace=folded, emptied=touched, prepared=parts, ranged=True)
    log.info("restored to %s and replayed: %d capture dates rewritten", restore_at, len({*touched, *fresh}))
    return table.read()


def with_listed(stored: DataFrame, wrong: DataFrame) -> DataFrame:
    """``stored`` with the playlists that ``wrong`` lists for a date, video and channel; the rest as it is.

    The corrections lie next to the rows they correct, so the rows are shuffled
    once, ``by_key_ranges``.
    """
    both = stored.withColumn("stored", F.lit(True)).unionByName(wrong, allowMissingColumns=True)
    group = Window.partitionBy(*STORED_ORDER, "channel_id")
    rows = by_key_ranges(both).withColumn("listed", F.max("listed").over(group)).where("stored")
    listed = F.col("listed").isNotNull()
    rows = rows.withColumns({c: F.when(listed, F.col(f"listed.{c}")).otherwise(F.col(c)) for c in PLAYLIST})
    return rows.drop("stored", "listed")


def reattribute_playlists(landing: Landing, table_path: str, staging_root: str | None = None) -> DataFrame:
    """Give every stored row the first playlist of its channel that lists the video now.

    Videos that no playlist lists keep what is stored.  Only capture dates with
    rows that change are written, and nothing if there are none.
    """
    table = SnapshotTable(landing.spark, table_path)
    folder = _run_folder(landing.spark, staging_root, "playlists", None)
    first = catalog.first_playlist(views.memberships(landing, views.playlist_items(landing, positions=False)))
    first = first.select("channel_id", "video_id", F.struct(*PLAYLIST).alias("listed"))
    first.write.mode("errorifexists").parquet(f"{folder}/first")
    first = landing.spark.read.schema(first.schema).parquet(f"{folder}/first")
    stale = ~F.struct(*PLAYLIST).eqNullSafe(F.col("listed"))
    wrong = table.read().join(first, ["channel_id", "video_id"]).where(stale).select(*STORED_ORDER, "channel_id", "listed")
    wrong.write.mode("errorifexists").parquet(f"{folder}/wrong")
    wrong = landing.spark.read.schema(wrong.schema).parquet(f"{folder}/wrong")
    dates = batch_dates(wrong)
    if dates:
        table.change(replace=with_listed(table.read_dates(dates, marked=True), wrong), emptied=dates, ranged=True)
    log.info("playlists: %d capture dates rewritten", len(dates))
    return table.read()


def publish_dashboard(landing: Landing, path: str) -> DataFrame:
    """Replace the dashboard's table at ``path`` as a whole; readers see the old rows or the new ones."""
    snapshots = landing.snapshots()
    return replace_table(dashboard_rows(snapshots, dedupe_daily(snapshots)), path)


def daily_cycle(landing: Landing, table_path: str, staging_root: str | None = None) -> DataFrame:
    """Ingest, then refresh, then backfill; each reads the table the previous one wrote."""
    ingest_daily(landing, table_path, staging_root)
    refresh_recent(landing, table_path, staging_root)
    return backfill_missing(landing, table_path, staging_root)
