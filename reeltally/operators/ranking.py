"""Row numbers within groups that may be very large.

``row_number()`` over ``Window.partitionBy(group)`` sorts a whole group in one
task, which fails when one channel or playlist holds a large share of all rows.
``row_number_within`` numbers rows through small buckets instead.  The caller
names a whole-number bucket that is coarse but consistent with the ordering (a
listing page, a minute of publish time), so that every row of an earlier bucket
comes before every row of a later one:

1. number rows within each (group, bucket), a small and balanced window;
2. count rows per (group, bucket), a table far smaller than the input, and turn
   the counts into each bucket's offset with running sums: one over the buckets
   of each span of ``SPAN`` bucket numbers, one over the spans of a group;
3. add the offset back with an equi-join on (group, bucket).

Every step is deterministic, so a recomputed task after an executor loss gives
the same numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPAN = 1000


def row_number_within(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    name: str,
    bucket: Column,
    bucket_descending: bool = False,
) -> DataFrame:
    """Add ``name`` = 1-based row number of each row within its group under ``order``.

    ``order`` must be a total order within a group, and ``bucket`` must not
    decrease along it (or not increase, with ``bucket_descending``).  Group and
    bucket values must not be NULL.
    """
    b = df.withColumn("_bucket", bucket.cast("long"))
    local = b.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*group_cols, "_bucket").orderBy(*order))
    )

    def ahead(parts: list[str], by: str) -> Column:
        order_by = F.col(by).desc() if bucket_descending else F.col(by).asc()
        w = Window.partitionBy(*parts).orderBy(order_by).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("_n").over(w), F.lit(0))

    span = F.floor(F.col("_bucket") / SPAN).alias("_span")
    buckets = b.groupBy(*group_cols, "_bucket", span).agg(F.count(F.lit(1)).alias("_n"))
    spans = b.groupBy(*group_cols, span).agg(F.count(F.lit(1)).alias("_n")).select(
        *group_cols, "_span", ahead(group_cols, "_span").alias("_before")
    )
    offsets = (
        buckets.withColumn("_within", ahead([*group_cols, "_span"], "_bucket"))
        .join(spans, [*group_cols, "_span"])
        .select(*group_cols, "_bucket", (F.col("_before") + F.col("_within")).alias("_offset"))
    )
    return (
        local.join(offsets, [*group_cols, "_bucket"])
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_bucket", "_local", "_offset")
    )


def counts_below(df: DataFrame, groups: list[str], value: str) -> DataFrame:
    """(groups, value, n, below, total): how often each value occurs, and how many smaller ones there are.

    ``value`` is a number that is not negative.  Equal values are counted before
    any shuffle; running sums go through ranges of values of about equal ratio,
    so a group of any size is spread over many tasks.
    """
    part = F.floor(F.ln(F.col(value).cast("double") + 1) * 64).alias("_part")
    counts = df.groupBy(*groups, value, part).agg(F.count(F.lit(1)).alias("n"))
    parts = counts.groupBy(*groups, "_part").agg(F.sum("n").alias("_n"))
    rising = Window.partitionBy(*groups).orderBy("_part")
    parts = parts.select(
        *groups, "_part", (F.sum("_n").over(rising) - F.col("_n")).alias("_ahead"),
        F.sum("_n").over(Window.partitionBy(*groups)).alias("total"),
    )
    inside = Window.partitionBy(*groups, "_part").orderBy(value)
    return counts.join(parts, [*groups, "_part"]).select(
        *groups, value, "n", (F.col("_ahead") + F.sum("n").over(inside) - F.col("n")).alias("below"), "total"
    )


def exact_median(counts: DataFrame, groups: list[str], value: str, name: str) -> DataFrame:
    """Median per group from the result of ``counts_below``; the mean of the two middle values of an even number."""

    def at(place: Column) -> Column:
        return F.max(F.when((F.col("below") < place) & (place <= F.col("below") + F.col("n")), F.col(value)))

    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    return counts.groupBy(*groups).agg(((at(low) + at(high)) / 2).cast("double").alias(name))
