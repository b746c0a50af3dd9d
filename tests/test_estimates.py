"""Approximate aggregates against exact answers, and the forecast on known curves."""

import datetime as dt
import math

from pyspark.sql import functions as F

from reeltally.operators import forecast, metrics
from reeltally.plans import queries
from tests.helpers import snapshot_row, snapshots


def test_approx_distinct_within_five_percent(spark, sf001):
    snaps = queries.typed_snapshots(spark, sf001)
    exact = {r["channel_id"]: r["n"] for r in snaps.groupBy("channel_id").agg(
        F.count_distinct("video_id").alias("n")).collect()}
    est = {r["channel_id"]: r["videos_estimate"] for r in metrics.approx_videos_per_channel(snaps).collect()}
    assert exact.keys() == est.keys()
    for ch, n in exact.items():
        assert abs(est[ch] - n) <= 0.05 * n


def test_quantile_rank_error_within_one_percent(spark, sf001):
    latest = queries.latest_snapshot_per_video(spark, sf001)
    views = {}
    for r in latest.select("channel_id", "view_count").collect():
        views.setdefault(r["channel_id"], []).append(r["view_count"])
    for r in metrics.view_quantiles_by_channel(latest).collect():
        vals = sorted(views[r["channel_id"]])
        n = len(vals)
        assert r["videos"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = sum(v < got for v in vals)
            hi = sum(v <= got for v in vals)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_forecast_recovers_a_log_curve(spark):
    published = dt.datetime(2024, 5, 1)
    rows = []
    for v, (a, b) in {"v1": (100.0, 50.0), "v2": (10.0, 400.0)}.items():
        for day in (1, 2, 5, 9, 20):
            age = (dt.datetime(2024, 5, 1 + day, 0, 0) - published).total_seconds() / 86400
            r = snapshot_row(video=v, views=int(round(a + b * math.log1p(age))), published=published)
            r["data_capture_date"] = (published + dt.timedelta(days=day)).date()
            r["data_capture_timestamp_utc"] = published + dt.timedelta(days=day)
            rows.append(r)
    # A video with a single capture borrows the channel's slope.
    single = snapshot_row(video="v3", views=500, published=published)
    single["data_capture_date"] = (published + dt.timedelta(days=3)).date()
    single["data_capture_timestamp_utc"] = published + dt.timedelta(days=3)
    rows.append(single)
    out = {r["video_id"]: r for r in forecast.view_growth_forecast(snapshots(spark, rows)).collect()}
    for v, (a, b) in {"v1": (100.0, 50.0), "v2": (10.0, 400.0)}.items():
        assert out[v]["method"] == "video_fit"
        assert math.isclose(out[v]["forecast_views_day_28"], a + b * math.log1p(28), rel_tol=0.01)
    assert out["v3"]["method"] == "channel_slope"
    assert out["v3"]["forecast_views_day_28"] > 500


def test_forecast_holdout_error_is_small(spark, sf001):
    """Fit on captures up to day 14 of each video, check against its observed day-28 views."""
    daily = queries.dedupe_daily(spark, sf001)
    age = F.datediff("data_capture_date", F.to_date("published_at"))
    train = daily.where(age <= 14)
    truth = daily.where(age == 28).select("video_id", F.col("view_count").alias("actual"))
    pred = forecast.view_growth_forecast(train).join(truth, "video_id")
    stats = pred.where(F.col("actual") > 0).agg(
        F.expr("percentile_approx(abs(forecast_views_day_28 - actual) / actual, 0.5)").alias("mape"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert stats["n"] > 0
    assert stats["mape"] < 0.5


def test_forecast_scales_old_videos_back(spark, sf001):
    """Views on day 7 from captures of day 14 and later, against the observed ones."""
    daily = queries.dedupe_daily(spark, sf001)
    age = F.datediff("data_capture_date", F.to_date("published_at"))
    truth = daily.where((age == 7) & (F.crc32("video_id") % 3 == 0)).select("video_id", F.col("view_count").alias("actual"))
    young = daily.join(truth, "video_id", "left_anti")
    late = daily.join(truth, "video_id", "left_semi").where(age >= 14)
    pred = forecast.view_growth_forecast(young.unionByName(late), horizon_days=7).where("method = 'scaled_back'")
    nearest = late.groupBy("video_id").agg(F.min_by("view_count", "data_capture_date").alias("first_count"))
    stats = pred.join(truth, "video_id").join(nearest, "video_id").where("actual > 0").agg(
        F.expr("avg(abs(forecast_views_day_28 - actual) / actual)").alias("model"),
        F.expr("avg(abs(first_count - actual) / actual)").alias("repeat"),
    ).first()
    assert stats["model"] < stats["repeat"]


def test_forecast_of_lone_captures(spark):
    """A channel with single captures only, one of them old and one from before publication."""
    published = dt.datetime(2024, 5, 1)
    rows = []
    for video, day in (("v1", 100), ("v2", -1), ("v3", 3)):
        r = snapshot_row(video=video, views=900, published=published)
        r["data_capture_timestamp_utc"] = published + dt.timedelta(days=day)
        r["data_capture_date"] = r["data_capture_timestamp_utc"].date()
        rows.append(r)
    out = {r["video_id"]: r for r in forecast.view_growth_forecast(snapshots(spark, rows)).collect()}
    assert set(out) == {"v1", "v2", "v3"}
    assert 0 < out["v1"]["forecast_views_day_28"] < 900
