"""Rewriting stored rows shuffles them once: the same ranges serve the work and the writing."""

from pyspark.sql import functions as F
from reeltally.plans.jobs import with_listed
from tests.helpers import snapshot_row, snapshots


def shuffles(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("Exchange ")


def stored_rows(spark):
    return snapshots(spark, [snapshot_row(video=f"v{i % 20}", day=1 + i % 3, views=i) for i in range(90)])


def test_correcting_playlists_shuffles_once(spark):
    stored = stored_rows(spark)
    wrong = stored.where("video_id = 'v1'").select(
        "data_capture_date", "video_id", "channel_id", F.struct(F.lit("p").alias("playlist_id"), F.lit("n").alias("playlist_name")).alias("listed")
    )
    rows = with_listed(stored, wrong)
    assert shuffles(rows) == 1
    assert rows.count() == 90
    assert rows.where("playlist_id = 'p' and playlist_name = 'n'").count() == stored.where("video_id = 'v1'").count()
