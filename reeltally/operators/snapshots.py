"""Choosing one snapshot row per key.

Ties on the capture timestamp are broken by the remaining columns in table
order, greatest value first and NULL lowest, so the choice never depends on
input order or partitioning.  ``row_number() = 1`` over a window is planned as
a partial top-1 (``WindowGroupLimit``) before the shuffle, so only one row per
key and map task crosses the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.schemas import SNAPSHOT_COLUMNS, SNAPSHOT_KEY

STORED_ORDER = ["data_capture_date", "video_id"]
CAPTURE_TS = "data_capture_timestamp_utc"


def newest_first(extra_first: list[Column] | None = None) -> list[Column]:
    """Ordering: newest capture first, then the row's values, NULL lowest."""
    order = [F.col(CAPTURE_TS).desc_nulls_last()]
    order += list(extra_first or [])
    order += [F.col(c).desc_nulls_last() for c in SNAPSHOT_COLUMNS if c != CAPTURE_TS]
    return order


def first_per_group(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row of each group under ``order``; helper column removed."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def by_key_ranges(rows: DataFrame) -> DataFrame:
    """Deal rows to tasks by ranges of (capture date, video), the order of the stored table.

    Windows whose partition names these two columns first need no other shuffle
    or sort, nor does writing their result to the table.
    """
    return rows.repartitionByRange(*STORED_ORDER)


def dedupe_daily(snapshots: DataFrame) -> DataFrame:
    """Latest capture per (video_id, data_capture_date); all columns unchanged."""
    return first_per_group(snapshots, SNAPSHOT_KEY, newest_first())


def latest_snapshot_per_video(snapshots: DataFrame) -> DataFrame:
    """Each video's most recent snapshot across all dates."""
    return first_per_group(snapshots, ["video_id"], newest_first())
