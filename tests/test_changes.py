"""Deleting and restoring stored rows, and states of the table in the past.

Pages, rows and change logs are made up for the tests.
"""

import datetime as dt
import json
import os

import pytest

from reeltally import schemas
from reeltally.operators import metrics
from tests.helpers import snapshot_row, snapshots

HOUR = dt.timedelta(hours=1)


def export_row(video, day, published="2024-05-01T00:00:00Z", views=10):
    row = {**snapshot_row(video=video, day=day, views=views), "published_at": published}
    return tuple(row[c] for c in schemas.SNAPSHOT_COLUMNS)


def moment(day, hour=0):
    return dt.datetime(2024, 6, day, hour)


def change(number, at, kind, row, run=None):
    return (number, run, at, kind, *row)


def page(number, at, asked, returned, body=None):
    items = [{"id": v} for v in returned]
    return (number, 1, at, at, asked, body or json.dumps({"items": items}))


def kept(df):
    return sorted((r["video_id"], r["data_capture_date"].day) for r in df.collect())


def test_standing_carries_values_over_gaps_and_moves(spark):
    rows = [
        snapshot_row("a", day=1, channel="x", views=5), snapshot_row("a", day=4, channel="y", views=9),
        snapshot_row("b", day=2, channel="y", views=1), snapshot_row("b", day=5, channel="y", views=2),
    ]
    got = metrics.catalogue_standing_daily(snapshots(spark, rows))
    assert sorted((r["channel_id"], r["as_of_date"].day, r["videos"], r["views"]) for r in got.collect()) == [
        ("x", 1, 1, 5), ("x", 2, 1, 5), ("x", 3, 1, 5), ("x", 4, 0, 0), ("x", 5, 0, 0),
        ("y", 2, 1, 1), ("y", 3, 1, 1), ("y", 4, 2, 10), ("y", 5, 2, 11),
    ]


def test_a_returning_title_starts_a_new_version(spark):
    rows = [snapshot_row(day=d, title=t, playlist=p) for d, t, p in
            [(1, "t", None), (3, "t", None), (4, "T", None), (5, "t", None), (6, "t", "PL"), (9, "t", "PL")]]
    got = sorted((r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["captures"]) for r in
                 metrics.video_versions(snapshots(spark, rows)).collect())
    assert got == [(1, 4, 2), (4, 5, 1), (5, 6, 1), (6, None, 2)]


def test_first_week_medians_and_shared_ranks(spark):
    def week(channel, views):
        return [snapshot_row(f"{channel}{i}", day=8, channel=channel, views=v, published=moment(1)) for i, v in enumerate(views)]

    daily = snapshots(spark, week("a", [4, 1, 4, 9]) + week("b", [0, 0, 7]) + week("c", [10**15]))
    got = {r["video_id"]: tuple(r)[3:7] for r in metrics.first_week_ranking(metrics.views_at_age(daily)).collect()}
    assert got == {
        "a0": (4, 4.0, 1.0, 2), "a1": (4, 4.0, 0.25, 4), "a2": (4, 4.0, 1.0, 2), "a3": (4, 4.0, 2.25, 1),
        "b0": (3, 0.0, None, 2), "b1": (3, 0.0, None, 2), "b2": (3, 0.0, None, 1), "c0": (1, 1e15, 1.0, 1),
    }
