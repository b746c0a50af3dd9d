import datetime as dt

from pyspark.sql import functions as F

from reeltally import schemas
from reeltally.operators import catalog, history
from tests.helpers import snapshot_row, snapshots

AS_OF = dt.datetime(2024, 7, 1, 1, 0, 0)


def as_of_col():
    return F.lit(AS_OF).cast("timestamp")


def test_first_playlist_takes_smallest_position_of_own_playlists(spark):
    memberships = spark.createDataFrame(
        [("UCa", "PL3", "three", 3, "v1", None, 1), ("UCa", "PL1", "one", 1, "v1", None, 9),
         ("UCb", "PL9", "other", 1, "v2", None, 1)],
        "channel_id string, playlist_id string, playlist_name string, playlist_pos int, "
        "video_id string, video_published_at timestamp, item_pos long",
    )
    got = {(r["channel_id"], r["video_id"]): r["playlist_id"]
           for r in catalog.first_playlist(memberships).collect()}
    assert got == {("UCa", "v1"): "PL1", ("UCb", "v2"): "PL9"}


def test_tracked_list_trims_and_dedupes(spark):
    rows = [(1, 3, " UCa\t"), (2, 1, "UCa"), (3, 2, "\u00a0 "), (4, 0, "UCb")]
    df = spark.createDataFrame(rows, schemas.TRACKED_CHANNELS)
    got = {r["channel_id"]: r["position"] for r in catalog.tracked_channel_list(df).collect()}
    assert got == {"UCa": 1, "UCb": 0}


def test_marks_fall_back_to_24_hours(spark):
    tracked = spark.createDataFrame([("UCa", 0), ("UCnew", 1)], "channel_id string, position int")
    snaps = snapshots(spark, [snapshot_row(channel="UCa", published=dt.datetime(2024, 6, 30, 5))])
    got = {r["channel_id"]: r for r in history.channel_marks(tracked, snaps, as_of_col()).collect()}
    assert got["UCa"]["from_history"] and got["UCa"]["mark_text"] == "2024-06-30T05:00:00Z"
    assert not got["UCnew"]["from_history"]
    assert got["UCnew"]["mark"] == AS_OF - dt.timedelta(hours=24)


def test_refresh_horizon_boundary_and_null_playlist(spark):
    cutoff = AS_OF - dt.timedelta(days=28)
    rows = [
        snapshot_row(video="keep", published=cutoff),
        snapshot_row(video="drop", published=cutoff - dt.timedelta(microseconds=1)),
        snapshot_row(video="nullpl", day=1, playlist="PLa", playlist_name="a", published=cutoff),
        snapshot_row(video="nullpl", day=2, playlist=None, published=cutoff),
    ]
    recent = history.published_within(snapshots(spark, rows), as_of_col())
    cands = {r["video_id"]: r["playlist_id"] for r in history.refresh_candidates(recent).collect()}
    assert cands == {"keep": None, "nullpl": None}


def test_capture_gaps(spark):
    rows = [snapshot_row(day=1), snapshot_row(day=4), snapshot_row(day=5), snapshot_row(video="one", day=3)]
    got = sorted((r["video_id"], r["missing_date"].day) for r in history.capture_gaps(snapshots(spark, rows)).collect())
    assert got == [("v1", 2), ("v1", 3)]


def test_snapshot_count_and_duplicates(spark):
    rows = [snapshot_row(), snapshot_row(), snapshot_row(hour=3), snapshot_row(day=2), snapshot_row(video="v2")]
    snaps = snapshots(spark, rows)
    c = history.snapshot_count(snaps).first()
    assert (c["total_rows"], c["distinct_keys"], c["videos"], c["capture_dates"]) == (5, 3, 2, 2)
    d = history.duplicate_keys_report(snaps).collect()
    assert [(r["copies"], r["distinct_rows"], r["distinct_timestamps"]) for r in d] == [(3, 2, 2)]
