"""Dashboard metrics over the snapshot table.

Per-video sequences (gains, title changes, views at age) are windows partitioned
by ``video_id``; a video has at most one row per day, so no group grows with the
table.  Per-channel results are partial aggregates, which stay small however
skewed the channels are.  Rankings inside a channel use ``row_number_within``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions import utc_week_start
from reeltally.operators.ranking import counts_below, exact_median, row_number_within
from reeltally.operators.snapshots import newest_first


def daily_view_gain(daily: DataFrame) -> DataFrame:
    """Views gained since the video's previous capture day (over de-duplicated rows)."""
    w = Window.partitionBy("video_id").orderBy("data_capture_date")
    prev_date = F.lag("data_capture_date").over(w)
    prev_views = F.lag("view_count").over(w)
    return daily.select(
        "video_id", "data_capture_date", "view_count", "channel_id",
        prev_date.alias("prev_capture_date"), prev_views.alias("prev_view_count"),
    ).select(
        "video_id", "data_capture_date", "view_count", "prev_capture_date", "prev_view_count",
        (F.col("view_count") - F.col("prev_view_count")).alias("view_gain"),
        F.datediff("data_capture_date", "prev_capture_date").cast("int").alias("days_since_prev"),
        "channel_id",
    )


GAIN_COLUMNS = [
    "video_id", "data_capture_date", "view_count", "prev_capture_date",
    "prev_view_count", "view_gain", "days_since_prev",
]


def counter_regressions(gains: DataFrame) -> DataFrame:
    return gains.where(F.col("view_gain") < 0).select(*GAIN_COLUMNS)


def top_gainers_daily(gains: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest view gains per capture day; ties by video_id.

    ``rank <= k`` over ``row_number`` is planned as a partial top-k before the
    shuffle, so a day's task receives at most ``k`` rows per map task.
    """
    w = Window.partitionBy("data_capture_date").orderBy(
        F.col("view_gain").desc(), F.col("video_id").asc()
    )
    return (
        gains.where(F.col("view_gain").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            "data_capture_date", F.col("rank").cast("int"), "video_id", "channel_id", "view_gain"
        )
    )


def channel_daily_totals(daily: DataFrame) -> DataFrame:
    return daily.groupBy("channel_id", "data_capture_date").agg(
        F.count(F.lit(1)).alias("videos"),
        F.sum("view_count").alias("views"),
        F.sum("like_count").alias("likes"),
        F.sum("comment_count").alias("comments"),
    )


def engagement_rates(latest: DataFrame) -> DataFrame:
    views = F.col("view_count")

    def rate(c):
        return F.when(views != 0, F.col(c).cast("double") / views.cast("double"))

    return latest.select(
        "video_id", "channel_id", "view_count",
        rate("like_count").alias("like_rate"), rate("comment_count").alias("comment_rate"),
    )


AGES = (1, 7, 28)


def views_at_age(daily: DataFrame) -> DataFrame:
    """Views on the publish date plus 1, 7 and 28 days (UTC dates).

    The publish time and the channel are those of the video's latest row, which
    is always among the de-duplicated ones.
    """
    latest = Window.partitionBy("video_id").orderBy(*newest_first())
    rows = daily.select(
        "video_id", "data_capture_date", "view_count",
        F.first("published_at").over(latest).alias("published_at"), F.first("channel_id").over(latest).alias("channel_id"),
    )
    age = F.datediff("data_capture_date", F.to_date("published_at"))
    return rows.where(age >= 0).groupBy("video_id", "published_at", "channel_id").agg(
        *[F.max(F.when(age == k, F.col("view_count"))).alias(f"views_day_{k}") for k in AGES]
    )


def first_week_ranking(at_age: DataFrame) -> DataFrame:
    """Each video's views after seven days against those of its channel's other videos."""
    videos = at_age.where(F.col("views_day_7").isNotNull()).select("video_id", "published_at", "channel_id", "views_day_7")
    counts = counts_below(videos, ["channel_id"], "views_day_7")
    medians = exact_median(counts, ["channel_id"], "views_day_7", "channel_median")
    ranks = counts.withColumn("rank_in_channel", F.col("total") - F.col("below") - F.col("n") + 1)
    return videos.join(ranks, ["channel_id", "views_day_7"]).join(medians, "channel_id").select(
        "video_id", "channel_id", "views_day_7", F.col("total").alias("channel_videos"), "channel_median",
        F.when(F.col("channel_median") != 0, F.col("views_day_7") / F.col("channel_median")).alias("times_median"),
        "rank_in_channel", "published_at",
    )


def publish_slots(ranking: DataFrame, offset_minutes: int) -> DataFrame:
    """How videos do against their channel's median, by local weekday (Monday is 1) and hour of publishing."""
    local = F.col("published_at") + F.make_dt_interval(mins=F.lit(offset_minutes))
    slots = ranking.where(F.col("times_median").isNotNull()).select(
        (F.weekday(local) + 1).cast("int").alias("weekday"), F.hour(local).alias("hour"), "channel_id", "times_median"
    )
    slot = ["weekday", "hour"]
    # Channels are counted from one row each, so no task keeps a set of them.
    sizes = slots.groupBy(*slot, "channel_id").agg(F.count(F.lit(1)).alias("n")).groupBy(*slot).agg(
        F.sum("n").alias("videos"), F.count(F.lit(1)).alias("channels")
    )
    return sizes.join(exact_median(counts_below(slots, slot, "times_median"), slot, "times_median", "typical_result"), slot)


def catalogue_standing_daily(daily: DataFrame) -> DataFrame:
    """Per channel and calendar day, the sums of its videos' last known counters.

    A capture adds the video's new values to its channel and takes the old ones
    from the channel it was in before; running sums of these changes give every
    day's standing without a row per video and day.
    """
    values = ["videos", "views", "likes", "comments"]
    rows = daily.select(
        "video_id", "data_capture_date", "channel_id", F.lit(1).cast("long").alias("videos"),
        F.col("view_count").alias("views"), F.col("like_count").alias("likes"), F.col("comment_count").alias("comments"),
    )
    before = F.lag(F.struct("channel_id", *values)).over(Window.partitionBy("video_id").orderBy("data_capture_date"))
    moves = rows.withColumn("old", before).select(
        "data_capture_date",
        F.explode(F.array(
            F.struct("channel_id", *values),
            F.struct(F.col("old.channel_id").alias("channel_id"), *[(-F.col(f"old.{v}")).alias(v) for v in values]),
        )).alias("m"),
    ).where(F.col("m.channel_id").isNotNull())
    by_day = moves.groupBy("m.channel_id", "data_capture_date").agg(*[F.sum(f"m.{v}").alias(v) for v in values])
    # At most one row per calendar day, however large the channel.
    days = Window.partitionBy("channel_id").orderBy("data_capture_date")
    end = F.date_add(F.col("end"), 1)
    last = daily.agg(F.max("data_capture_date").alias("end"))
    return (
        by_day.join(F.broadcast(last), F.col("data_capture_date") <= F.col("end"))
        .select(
            "channel_id", *[F.sum(v).over(days).alias(v) for v in values],
            F.sequence("data_capture_date", F.date_sub(F.coalesce(F.lead("data_capture_date").over(days), end), 1)).alias("d"),
        )
        .select("channel_id", F.explode("d").alias("as_of_date"), *values)
    )


VERSIONED = ["video_title", "channel_id", "channel_name", "playlist_id", "playlist_name", "video_duration_seconds"]


def video_versions(daily: DataFrame) -> DataFrame:
    """Unbroken series of captures with equal descriptive data, and when each held."""
    w = Window.partitionBy("video_id").orderBy("data_capture_date")
    now = F.struct(*VERSIONED)
    rows = daily.select(
        "video_id", "data_capture_date", *VERSIONED, F.row_number().over(w).alias("_n"),
        F.count(F.lit(1)).over(Window.partitionBy("video_id")).alias("_rows"),
        now.eqNullSafe(F.lag(now).over(w)).alias("_same"),
    )
    following = F.coalesce(F.lead("_n").over(w), F.col("_rows") + 1)
    return rows.where(~F.col("_same")).select(
        "video_id", F.col("data_capture_date").alias("valid_from"), F.lead("data_capture_date").over(w).alias("valid_to"),
        *VERSIONED, (following - F.col("_n")).cast("long").alias("captures"),
    )


def dashboard_rows(snapshots: DataFrame, daily: DataFrame) -> DataFrame:
    """Per video: current counters, gains over one and seven days, and the current names of channel and playlist."""
    stamp = "data_capture_timestamp_utc"

    def current(of: str, name: str) -> DataFrame:
        newest = F.max(F.struct(stamp, name))[name]
        return snapshots.where(F.col(of).isNotNull()).groupBy(of).agg(newest.alias(name))

    latest = Window.partitionBy("video_id").orderBy(*newest_first())
    rows = daily.withColumn("_place", F.row_number().over(latest)).withColumn(
        "last_captured", F.first("data_capture_date").over(latest)
    )

    def earlier(days: int) -> Column:
        old = F.col("data_capture_date") <= F.date_sub("last_captured", days)
        return F.max_by(F.when(old, F.col("view_count")), F.when(old, F.col("data_capture_date")))

    kept = ["video_title", "channel_id", "playlist_id", "published_at", "video_duration_seconds", "view_count", "like_count", "comment_count"]
    videos = rows.groupBy("video_id", "last_captured").agg(
        F.max(F.when(F.col("_place") == 1, F.struct(*kept))).alias("v"), earlier(1).alias("_day"), earlier(7).alias("_week")
    ).select("video_id", "v.*", "last_captured", "_day", "_week")
    return (
        videos.join(current("channel_id", "channel_name"), "channel_id")
        .join(current("playlist_id", "playlist_name"), "playlist_id", "left")
        .select(
            "video_id", "video_title", "channel_id", "channel_name", "playlist_id", "playlist_name", "published_at",
            "video_duration_seconds", "view_count", "like_count", "comment_count", "last_captured",
            (F.col("view_count") - F.col("_day")).alias("gained_1_day"), (F.col("view_count") - F.col("_week")).alias("gained_7_days"),
        )
    )


def playlist_performance(latest: DataFrame) -> DataFrame:
    name = F.max(F.struct("data_capture_timestamp_utc", "playlist_name"))
    return (
        latest.where(F.col("playlist_id").isNotNull())
        .groupBy("channel_id", "playlist_id")
        .agg(
            name.alias("_n"),
            F.count(F.lit(1)).alias("videos"),
            F.sum("view_count").alias("total_views"),
        )
        .select(
            "channel_id", "playlist_id", F.col("_n.playlist_name").alias("playlist_name"),
            "videos", "total_views",
            (F.col("total_views").cast("double") / F.col("videos")).alias("avg_views"),
        )
    )


def duration_band(seconds) -> F.Column:
    s = F.col(seconds)
    return (
        F.when(s == 0, "unknown")
        .when(s.between(1, 60), "short")
        .when(s.between(61, 600), "medium")
        .when(s.between(601, 3600), "long")
        .when(s > 3600, "very_long")
    )


def duration_band_stats(latest: DataFrame) -> DataFrame:
    return (
        latest.withColumn("band", duration_band("video_duration_seconds"))
        .groupBy("band")
        .agg(
            F.count(F.lit(1)).alias("videos"),
            F.sum("view_count").alias("total_views"),
            F.max("view_count").alias("max_views"),
        )
    )


def title_changes(daily: DataFrame) -> DataFrame:
    w = Window.partitionBy("video_id").orderBy("data_capture_timestamp_utc", "data_capture_date")
    return (
        daily.select(
            "video_id", "data_capture_date", "video_title",
            F.lag("video_title").over(w).alias("old_title"),
        )
        .where(F.col("old_title").isNotNull() & (F.col("old_title") != F.col("video_title")))
        .select(
            "video_id", F.col("data_capture_date").alias("changed_on"), "old_title",
            F.col("video_title").alias("new_title"),
        )
    )


def channel_names(snapshots: DataFrame) -> DataFrame:
    return snapshots.groupBy("channel_id", "channel_name").agg(
        F.min("data_capture_date").alias("first_seen"),
        F.max("data_capture_date").alias("last_seen"),
        F.count(F.lit(1)).alias("rows"),
    )


def publish_calendar(latest: DataFrame) -> DataFrame:
    return (
        latest.withColumn("week_start", utc_week_start("published_at"))
        .groupBy("channel_id", "week_start")
        .agg(F.count(F.lit(1)).alias("videos"))
    )


def videos_by_date(latest: DataFrame) -> DataFrame:
    """Each channel's videos ranked newest first; ties by video_id (binary order)."""
    ranked = row_number_within(
        latest.select("channel_id", "video_id", "published_at"),
        ["channel_id"],
        [F.col("published_at").desc_nulls_last(), F.col("video_id").asc()],
        "rank_in_channel",
        bucket=F.coalesce(F.floor(F.unix_seconds("published_at") / 60), F.lit(0)),
        bucket_descending=True,
    )
    return ranked.select("channel_id", "rank_in_channel", "video_id", "published_at")


def approx_videos_per_channel(snapshots: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct videos per channel (partial sketches per task)."""
    return snapshots.groupBy("channel_id").agg(
        F.approx_count_distinct("video_id", rsd).cast("double").alias("videos_estimate")
    )


def view_quantiles_by_channel(latest: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of current views per channel.

    ``percentile_approx`` keeps a bounded quantile sketch per group, merged from
    per-task partial sketches, so a very large channel costs no more memory than
    a small one.  Accuracy 10000 bounds the rank error by 1/10000 of the group.
    """
    q = F.percentile_approx("view_count", [0.5, 0.9, 0.99], accuracy)
    return (
        latest.groupBy("channel_id")
        .agg(F.count(F.lit(1)).alias("videos"), q.alias("_q"))
        .select(
            "channel_id", "videos",
            F.col("_q")[0].cast("long").alias("p50"),
            F.col("_q")[1].cast("long").alias("p90"),
            F.col("_q")[2].cast("long").alias("p99"),
        )
    )


def channel_weekly_growth(gains: DataFrame) -> DataFrame:
    """Per channel and week (Monday start): videos captured and views gained that week.

    A gain belongs to the week of the capture that observed it; first captures
    carry no gain.
    """
    return (
        gains.withColumn(
            "week_start",
            F.to_date(F.date_trunc("week", F.col("data_capture_date").cast("timestamp"))),
        )
        .groupBy("channel_id", "week_start")
        .agg(
            F.count_distinct("video_id").alias("videos"),
            F.coalesce(F.sum("view_gain"), F.lit(0)).cast("long").alias("views_gained"),
        )
    )


def playlist_attribution_drift(daily: DataFrame) -> DataFrame:
    """Captures whose playlist differs from the video's previous capture (NULL-aware)."""
    w = Window.partitionBy("video_id").orderBy("data_capture_timestamp_utc", "data_capture_date")
    prev = F.lag("playlist_id").over(w)
    first = F.row_number().over(w) == 1
    return (
        daily.select(
            "video_id", "data_capture_date", "playlist_id",
            prev.alias("old_playlist_id"), first.alias("_first"),
        )
        .where(~F.col("_first") & ~F.col("playlist_id").eqNullSafe(F.col("old_playlist_id")))
        .select(
            "video_id", F.col("data_capture_date").alias("changed_on"), "old_playlist_id",
            F.col("playlist_id").alias("new_playlist_id"),
        )
    )


def stale_videos(recent_latest: DataFrame, as_of) -> DataFrame:
    """Videos due for refresh whose latest capture is older than the refresh day."""
    run_day = F.to_date(as_of)
    return recent_latest.where(F.col("data_capture_date") < run_day).select(
        "video_id", "channel_id", "published_at",
        F.col("data_capture_date").alias("last_capture_date"),
        F.datediff(run_day, F.col("data_capture_date")).alias("days_stale"),
    )
