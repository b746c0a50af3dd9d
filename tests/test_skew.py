"""A key holding a third of all rows: results stay exact, copies collapse before shuffles."""

import re

from pyspark.sql import functions as F
from reeltally.operators.snapshots import dedupe_daily
from tests.helpers import snapshot_row, snapshots


def hot_table(spark):
    rows = [snapshot_row(video="hot", views=i % 7, minute=i % 60) for i in range(1500)]
    rows += [snapshot_row(video=f"v{i}", day=1 + i % 3, views=i) for i in range(3000)]
    return snapshots(spark, rows).repartition(8)


def test_dedupe_with_a_hot_key(spark):
    table = hot_table(spark)
    out = dedupe_daily(table)
    hot = out.where(F.col("video_id") == "hot").collect()
    assert len(hot) == 1 and hot[0]["data_capture_timestamp_utc"].minute == 59
    assert hot[0]["view_count"] == max(i % 7 for i in range(1500) if i % 60 == 59)
    plan = out._jdf.queryExecution().executedPlan().toString()
    # The partial top-1 stands below the exchange, so each task ships one copy.
    below = plan[plan.index("Exchange hashpartitioning"):]
    assert re.search(r"WindowGroupLimit .*Partial", below)
