from reeltally.operators.snapshots import dedupe_daily, latest_snapshot_per_video
from tests.helpers import as_set, snapshot_row, snapshots


def test_dedupe_keeps_latest_capture_per_day(spark):
    rows = [snapshot_row(day=1, hour=1, views=1), snapshot_row(day=1, hour=9, views=2),
            snapshot_row(day=2, hour=1, views=3)]
    out = dedupe_daily(snapshots(spark, rows))
    assert sorted(r["view_count"] for r in out.collect()) == [2, 3]


def test_dedupe_tie_break_and_identical_copies(spark):
    rows = [snapshot_row(title="a", views=5), snapshot_row(title="b", views=1),
            snapshot_row(title="b", views=1), snapshot_row(title="b", playlist=None)]
    out = dedupe_daily(snapshots(spark, rows)).collect()
    assert len(out) == 1 and out[0]["video_title"] == "b" and out[0]["view_count"] == 10


def test_dedupe_null_is_lowest(spark):
    rows = [snapshot_row(playlist=None), snapshot_row(playlist="PLx", playlist_name="x")]
    assert dedupe_daily(snapshots(spark, rows)).first()["playlist_id"] == "PLx"


def test_dedupe_is_idempotent_and_order_free(spark):
    rows = [snapshot_row(video=f"v{i % 7}", day=1 + i % 3, hour=i % 5, views=i) for i in range(60)]
    df = snapshots(spark, rows)
    once = dedupe_daily(df)
    assert as_set(dedupe_daily(once)) == as_set(once)
    shuffled = snapshots(spark, list(reversed(rows))).repartition(5)
    assert as_set(dedupe_daily(shuffled)) == as_set(once)


def test_latest_per_video_spans_dates(spark):
    rows = [snapshot_row(day=1, hour=23, views=1), snapshot_row(day=2, hour=0, views=2)]
    out = latest_snapshot_per_video(snapshots(spark, rows)).collect()
    assert [r["view_count"] for r in out] == [2]
    assert out[0]["data_capture_date"].day == 2
