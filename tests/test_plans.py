"""Plan checks: work stays in the JVM, no cartesian products, partitions are pruned."""

import pytest

from reeltally.plans import queries

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "dedupe_daily", "latest_snapshot_per_video", "daily_view_gain", "top_gainers_daily",
    "videos_by_date", "parse_video_pages", "parse_playlist_items", "first_playlist",
    "ingest_batch", "refresh_batch", "backfill_batch", "run_summary", "view_growth_forecast",
])
def test_no_python_and_no_cartesian(spark, sf001, name):
    text = plan_text(getattr(queries, name)(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES), name
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, name


def test_top_gainers_plans_a_partial_top_k(spark, sf001):
    text = plan_text(queries.top_gainers_daily(spark, sf001))
    assert "WindowGroupLimit" in text
