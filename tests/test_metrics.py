"""Small tables whose answers are written by hand."""

import datetime as dt

from reeltally.operators import catalog, metrics
from tests.helpers import snapshot_row, snapshots


def test_view_gain_since_the_previous_capture(spark):
    rows = [snapshot_row(day=1, views=10), snapshot_row(day=4, views=25), snapshot_row(day=5, views=20),
            snapshot_row(video="v2", day=4, views=7)]
    got = {(r["video_id"], r["data_capture_date"].day): (r["view_gain"], r["days_since_prev"])
           for r in metrics.daily_view_gain(snapshots(spark, rows)).collect()}
    assert got == {("v1", 1): (None, None), ("v1", 4): (15, 3), ("v1", 5): (-5, 1), ("v2", 4): (None, None)}


def test_views_at_age_count_utc_dates(spark):
    late = dt.datetime(2024, 5, 31, 23, 59)
    rows = snapshots(spark, [snapshot_row(day=1, views=10, published=late), snapshot_row(day=7, views=70, published=late),
                             snapshot_row(day=28, views=280, published=late), snapshot_row(day=29, views=290, published=late)])
    got = metrics.views_at_age(rows).first()
    assert (got["views_day_1"], got["views_day_7"], got["views_day_28"]) == (10, 70, 280)


def test_missing_videos_are_stored_under_no_channel(spark):
    uploads = spark.createDataFrame(
        [("UCa", "v1", None), ("UCa", "new", None)], "channel_id string, video_id string, video_published_at timestamp"
    )
    stored = snapshots(spark, [snapshot_row(channel="UCb"), snapshot_row(channel="UCb", day=2)])
    assert [r["video_id"] for r in catalog.missing_videos(uploads, stored).collect()] == ["new"]


def test_playlists_are_numbered_across_pages(spark):
    listing = spark.createDataFrame(
        [("UCa", 2, 0, "PLc", "c"), ("UCa", 1, 1, "PLa", "a"), ("UCa", 1, 0, "PLb", "b"), ("UCa", 2, 1, "PLb", "b"),
         ("UCb", 1, 0, "PLz", "z")],
        "channel_id string, page_no int, item_index int, playlist_id string, playlist_name string",
    )
    got = {(r["channel_id"], r["playlist_id"]): r["playlist_pos"] for r in catalog.parse_playlists(listing).collect()}
    assert got == {("UCa", "PLb"): 1, ("UCa", "PLa"): 2, ("UCa", "PLc"): 3, ("UCb", "PLz"): 1}
