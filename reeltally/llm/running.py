"""Running totals inside groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, group: str, part: Column, order: list[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the group that come before a row.

    ``part`` is a whole number that never falls along ``order`` and cuts every
    group into small ranges, so a hot group is sorted by many tasks.  ``df`` is
    read twice and should be a stored table; ``group`` must not be null.
    """
    ranged = df.withColumn("_part", part).withColumn("_value", value.cast("long"))
    ahead = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)
    inside = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    parts = ranged.groupBy(group, "_part").agg(F.sum("_value").alias("_sum"))
    parts = parts.select(group, "_part", (F.sum("_sum").over(ahead) - F.col("_sum")).alias("_ahead"))
    return (
        ranged.join(parts, [group, "_part"])
        .withColumn(name, F.col("_ahead") + F.sum("_value").over(inside) - F.col("_value"))
        .drop("_part", "_value", "_ahead")
    )
