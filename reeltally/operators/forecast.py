"""Forecast each video's views 28 days after publication.

A count captured within half a day of that age is taken as it is.  Otherwise
``views = a + b * ln(1 + age_days)`` is fitted by least squares over a video's
de-duplicated captures.  A video with fewer than two distinct ages takes the
pooled slope of its channel's videos, and a channel without one a slope of 0.

A video first captured after that age has no early counts to fit.  Its earliest
count is scaled back along the common growth curve, which is the sum of the
fitted curves of all videos captured within a week of publication.

The fits need only sums per video, so they are partial aggregates: no rows are
gathered per video, and a large channel costs nothing extra.  A capture from
before the publish time counts as age 0.  Every stored video has a row, and no
forecast is below 0.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON_DAYS = 28
YOUNG_DAYS = 7


def _age_days() -> F.Column:
    micros = F.unix_micros("data_capture_timestamp_utc") - F.unix_micros("published_at")
    return F.greatest(micros.cast("double") / F.lit(86_400_000_000.0), F.lit(0.0))


def view_growth_forecast(daily: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    points = (
        daily.select("video_id", "channel_id", "view_count", _age_days().alias("age"),
                     "data_capture_timestamp_utc")
        .withColumn("x", F.log1p("age"))
        .withColumn("y", F.col("view_count").cast("double"))
    )
    latest = F.max(F.struct("data_capture_timestamp_utc", "age", "view_count"))
    earliest = F.min(F.struct("age", "view_count"))
    off = F.abs(F.col("age") - F.lit(horizon_days))
    at_horizon = F.min(F.when(off <= 0.5, F.struct(off.alias("off"), "view_count")))
    per_video = points.groupBy("video_id").agg(
        F.max("channel_id").alias("channel_id"),
        F.count(F.lit(1)).alias("n"),
        F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy"),
        latest.alias("last"), earliest.alias("first"), at_horizon.alias("seen"),
    )
    centred = per_video.select(
        "*",
        (F.col("sxx") - F.col("sx") * F.col("sx") / F.col("n")).alias("cxx"),
        (F.col("sxy") - F.col("sx") * F.col("sy") / F.col("n")).alias("cxy"),
    )
    pooled = centred.groupBy("channel_id").agg(
        F.try_divide(F.sum("cxy"), F.sum("cxx")).alias("channel_slope")
    )
    own_fit = (F.col("n") >= 2) & (F.col("cxx") > F.lit(1e-12))
    slope = F.when(own_fit, F.try_divide("cxy", "cxx")).otherwise(
        F.coalesce(F.col("channel_slope"), F.lit(0.0))
    )
    x_h = math.log1p(horizon_days)
    fitted = centred.join(pooled, "channel_id", "left").withColumn("b", slope)
    intercept = F.col("sy") / F.col("n") - F.col("b") * F.col("sx") / F.col("n")
    fitted = fitted.withColumn("a", intercept)
    # A single row, read as a scalar subquery.
    young = own_fit & (F.col("first.age") <= YOUNG_DAYS)
    common = fitted.agg(
        F.coalesce(F.sum(F.when(young, F.greatest("a", F.lit(0.0)))), F.lit(0.0)).alias("common_a"),
        F.coalesce(F.sum(F.when(young, F.greatest("b", F.lit(0.0)))), F.lit(0.0)).alias("common_b"),
    )

    def curve(log_age) -> F.Column:
        known = F.col("common.common_a") + F.col("common.common_b") * log_age
        return F.when(F.col("common.common_b") > 0, known).otherwise(log_age)

    scaled = F.col("first.view_count") * curve(F.lit(x_h)) / curve(F.log1p("first.age"))
    old = F.col("first.age") > horizon_days
    forecast = (
        F.when(F.col("seen").isNotNull(), F.col("seen.view_count").cast("double"))
        .when(old, scaled)
        .otherwise(F.greatest(F.col("a") + F.col("b") * F.lit(x_h), F.lit(0.0)))
    )
    common = common.select(F.struct("common_a", "common_b").alias("common")).scalar()
    return fitted.withColumn("common", common).select(
        "video_id",
        "channel_id",
        F.col("n").cast("long").alias("observations"),
        F.col("last.age").alias("last_age_days"),
        F.col("last.view_count").alias("last_view_count"),
        F.col("b").alias("growth_per_log_day"),
        forecast.alias("forecast_views_day_28"),
        F.when(F.col("seen").isNotNull(), "observed").when(old, "scaled_back")
        .when(own_fit, "video_fit").otherwise("channel_slope").alias("method"),
    )
