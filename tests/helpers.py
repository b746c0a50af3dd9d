"""Small frames built by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reeltally import schemas

T0 = dt.datetime(2024, 6, 1, 1, 0, 0)


def snapshot_row(video="v1", day=1, hour=1, title="t", channel="UCa", playlist=None,
                 playlist_name=None, views=10, published=dt.datetime(2024, 5, 1), minute=0):
    """One snapshot row as a dict; capture on 2024-06-<day> at <hour>:<minute>."""
    ts = dt.datetime(2024, 6, day, hour, minute)
    return {
        "video_id": video, "video_title": title, "channel_name": "name " + channel,
        "channel_id": channel, "playlist_id": playlist, "playlist_name": playlist_name,
        "published_at": published, "video_duration_seconds": 60, "like_count": 1,
        "view_count": views, "comment_count": 0, "data_capture_date": ts.date(),
        "data_capture_timestamp_utc": ts,
    }


def snapshots(spark, rows):
    return spark.createDataFrame(
        [tuple(r[c] for c in schemas.SNAPSHOT_COLUMNS) for r in rows], schemas.SNAPSHOT
    )


def rows_of(df, order=None):
    cols = order or df.columns
    return [tuple(r) for r in df.orderBy(*cols).collect()]


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


def one_col(df, name):
    return sorted(r[0] for r in df.select(F.col(name)).collect())
