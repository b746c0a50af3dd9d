"""Read-only queries over a landing folder.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the landed
page tables and the exported snapshot table (``daily_metrics``), and returns a
lazy DataFrame.  Runs are chosen from ``fetch_runs``: the latest run of the
relevant job, whatever its status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions import duration_seconds, duration_supported
from reeltally.operators import catalog, forecast, history, metrics, runs, titles
from reeltally.operators.snapshots import dedupe_daily as _dedupe
from reeltally.operators.snapshots import latest_snapshot_per_video as _latest
from reeltally.plans import batches, views
from reeltally.sources import pages
from reeltally.sources.tables import Landing, stored_snapshots


def _landing(spark: SparkSession, data_dir: str) -> Landing:
    return Landing(spark, data_dir)


# Snapshot table -------------------------------------------------------------


def typed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return _landing(spark, data_dir).snapshots()


def dedupe_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dedupe(typed_snapshots(spark, data_dir))


def latest_snapshot_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    return _latest(typed_snapshots(spark, data_dir))


def known_video_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.known_video_ids(typed_snapshots(spark, data_dir))


def snapshot_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.snapshot_count(typed_snapshots(spark, data_dir))


def duplicate_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows count as distinct by their stored text, so publish times are not parsed."""
    return history.duplicate_keys_report(stored_snapshots(spark, Landing(spark, data_dir).snapshot_export_path))


def capture_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.capture_gaps(typed_snapshots(spark, data_dir))


def daily_view_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    gains = metrics.daily_view_gain(dedupe_daily(spark, data_dir))
    return gains.select(*metrics.GAIN_COLUMNS)


def counter_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.counter_regressions(metrics.daily_view_gain(dedupe_daily(spark, data_dir)))


def top_gainers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.top_gainers_daily(metrics.daily_view_gain(dedupe_daily(spark, data_dir)))


def channel_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.channel_daily_totals(dedupe_daily(spark, data_dir))


def engagement_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.engagement_rates(latest_snapshot_per_video(spark, data_dir))


def views_at_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.views_at_age(dedupe_daily(spark, data_dir)).drop("channel_id")


def first_week_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.first_week_ranking(metrics.views_at_age(dedupe_daily(spark, data_dir))).drop("published_at")


def publish_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slots in local time at UTC+05:30, all year."""
    ranking = metrics.first_week_ranking(metrics.views_at_age(dedupe_daily(spark, data_dir)))
    return metrics.publish_slots(ranking, offset_minutes=330)


def catalogue_standing_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.catalogue_standing_daily(dedupe_daily(spark, data_dir))


def video_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.video_versions(dedupe_daily(spark, data_dir))


def title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.title_words(latest_snapshot_per_video(spark, data_dir))


def run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = _landing(spark, data_dir)
    return runs.run_durations(landing.fetch_runs, landing.table("run_ends"))


def playlist_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.playlist_performance(latest_snapshot_per_video(spark, data_dir))


def duration_band_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.duration_band_stats(latest_snapshot_per_video(spark, data_dir))


def title_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.title_changes(dedupe_daily(spark, data_dir))


def channel_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.channel_names(typed_snapshots(spark, data_dir))


def publish_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.publish_calendar(latest_snapshot_per_video(spark, data_dir))


def videos_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.videos_by_date(latest_snapshot_per_video(spark, data_dir))


def approx_videos_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.approx_videos_per_channel(typed_snapshots(spark, data_dir))


def view_quantiles_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.view_quantiles_by_channel(latest_snapshot_per_video(spark, data_dir))


def channel_weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.channel_weekly_growth(metrics.daily_view_gain(dedupe_daily(spark, data_dir)))


def playlist_attribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.playlist_attribution_drift(dedupe_daily(spark, data_dir))


def stale_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh candidates of the latest refresh run not captured on or after its day."""
    landing = _landing(spark, data_dir)
    run = runs.require_run(landing.fetch_runs, "refresh")
    recent = history.published_within(landing.snapshots(), run.as_of)
    return metrics.stale_videos(_latest(recent), run.as_of)


def view_growth_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.view_growth_forecast(dedupe_daily(spark, data_dir))


# Runs and marks ---------------------------------------------------------------


def channel_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = _landing(spark, data_dir)
    run = runs.require_run(landing.fetch_runs, "ingest")
    return batches.marks(landing, landing.snapshots(), run).select(
        "channel_id", "mark", "from_history", "mark_text"
    )


def tracked_without_history(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = _landing(spark, data_dir)
    run = runs.require_run(landing.fetch_runs, "ingest")
    return history.tracked_without_history(batches.marks(landing, landing.snapshots(), run))


def search_mark_check(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = _landing(spark, data_dir)
    run = runs.require_run(landing.fetch_runs, "ingest")
    m = batches.marks(landing, landing.snapshots(), run)
    return history.search_mark_check(landing.search_pages, run.run_id, m)


def published_within(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = _landing(spark, data_dir)
    run = runs.require_run(landing.fetch_runs, "refresh")
    return history.published_within(landing.snapshots(), run.as_of)


def refresh_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = _landing(spark, data_dir)
    run = runs.require_run(landing.fetch_runs, "refresh")
    return batches.refresh_candidates(landing.snapshots(), run).drop("channel_id")


def refreshed_untracked_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = _landing(spark, data_dir)
    run = runs.require_run(landing.fetch_runs, "refresh")
    cands = batches.refresh_candidates(landing.snapshots(), run)
    return history.refreshed_untracked_channels(cands, views.tracked(landing))


def pages_of_unusable_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.pages_of_unusable_runs(_landing(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = _landing(spark, data_dir)
    return runs.run_summary(
        landing, pages.quarantine_bad_pages(landing), views.video_items(landing)
    )


def refresh_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = _landing(spark, data_dir)
    return runs.refresh_coverage(
        landing.fetch_runs, landing.video_pages, views.video_items(landing)
    )


# Landed pages -------------------------------------------------------------------


def quarantine_bad_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.quarantine_bad_pages(_landing(spark, data_dir))


def parse_video_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.video_items(_landing(spark, data_dir))


def duration_values(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = pages.video_items_raw(_landing(spark, data_dir).video_pages)
    texts = raw.where(F.col("duration_text").isNotNull() & (F.col("duration_text") != ""))
    texts = texts.select("duration_text").distinct()
    ok = duration_supported("duration_text")
    return texts.select(
        "duration_text",
        ok.alias("supported"),
        F.when(ok, duration_seconds("duration_text", strict=False)).alias("seconds"),
    )


def unreturned_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested ids missing from the reply of a usable page."""
    landing = _landing(spark, data_dir)
    vp = landing.video_pages
    usable = pages.usable_pages(vp.select("page_id", "run_id", "captured_at", "requested_ids", "body"))
    requested = usable.select(
        "page_id", "run_id", "captured_at", F.explode("requested_ids").alias("video_id")
    ).distinct()
    returned = pages.page_items(vp.select("page_id", "body"), "video_pages").select(
        "page_id", F.col("item.id").alias("video_id")
    )
    return requested.join(returned, ["page_id", "video_id"], "left_anti").select(
        "page_id", "video_id", "run_id", "captured_at"
    )


def parse_channel_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.channels(_landing(spark, data_dir))


def parse_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.playlists(_landing(spark, data_dir))


def parse_playlist_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.playlist_items(_landing(spark, data_dir))


def parse_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.search_hits(_landing(spark, data_dir))


def parse_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.uploads(_landing(spark, data_dir))


def tracked_channel_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.tracked(_landing(spark, data_dir))


def resolve_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.resolve_handles(views.channels(_landing(spark, data_dir)))


def channel_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.directory(_landing(spark, data_dir))


def playlist_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.memberships(_landing(spark, data_dir))


def first_playlist(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = _landing(spark, data_dir)
    members = views.memberships(landing, views.playlist_items(landing, positions=False))
    return catalog.first_playlist(members)


def uploads_head(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = _landing(spark, data_dir)
    listing = pages.parse_playlist_item_listing(landing.playlist_item_pages)
    return catalog.uploads_head(views.directory(landing), listing)


def uploads_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest captured details of every uploads-playlist video, labelled 'Uploads'."""
    landing = _landing(spark, data_dir)
    ups = views.directory(landing).where(F.col("uploads_playlist_id").isNotNull())
    items = views.playlist_items(landing, positions=False)
    listed = (
        ups.join(items, ups.uploads_playlist_id == items.playlist_id)
        .groupBy("video_id")
        .agg(F.min("uploads_playlist_id").alias("playlist_id"))
    )
    details = views.video_items(landing).join(listed, "video_id")
    return _latest(batches.snapshot_rows(details.withColumn("playlist_name", F.lit("Uploads"))))


# Catalogue checks -----------------------------------------------------------------


def missing_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = _landing(spark, data_dir)
    return batches.missing_videos(landing, landing.snapshots())


def backfill_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = _landing(spark, data_dir)
    return batches.backfill_coverage(landing, landing.snapshots())


def late_published_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = _landing(spark, data_dir)
    run = runs.require_run(landing.fetch_runs, "ingest")
    snaps = landing.snapshots()
    return history.late_published_missed(
        batches.missing_videos(landing, snaps), batches.marks(landing, snaps, run)
    )


def foreign_playlist_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = _landing(spark, data_dir)
    members = views.memberships(landing, views.playlist_items(landing, positions=False))
    return catalog.foreign_playlist_videos(members, _latest(landing.snapshots()))


def unattributed_listed_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = _landing(spark, data_dir)
    members = views.memberships(landing, views.playlist_items(landing, positions=False))
    first = catalog.first_playlist(members)
    return catalog.unattributed_listed_videos(_latest(landing.snapshots()), first)


def ingest_playlist_map(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = _landing(spark, data_dir)
    run = runs.require_run(landing.fetch_runs, "ingest")
    return batches.ingest_playlist_map(landing, landing.snapshots(), run)


def new_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = _landing(spark, data_dir)
    run = runs.require_run(landing.fetch_runs, "ingest")
    return batches.new_videos(landing, landing.snapshots(), run)


def ingest_channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = _landing(spark, data_dir)
    run = runs.require_run(landing.fetch_runs, "ingest")
    return batches.ingest_channel_summary(landing, landing.snapshots(), run)


# Job batches ------------------------------------------------------------------------


def ingest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = _landing(spark, data_dir)
    run = runs.require_run(landing.fetch_runs, "ingest")
    return batches.ingest_batch(landing, landing.snapshots(), run)


def refresh_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = _landing(spark, data_dir)
    run = runs.require_run(landing.fetch_runs, "refresh")
    return batches.refresh_batch(landing, landing.snapshots(), run)


def backfill_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = _landing(spark, data_dir)
    run = runs.require_run(landing.fetch_runs, "backfill")
    return batches.backfill_batch(landing, landing.snapshots(), run)
