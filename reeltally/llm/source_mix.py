"""Mixing sources to target weights, counted in words.

Every source gets a share of the mix by its weight.  No source is repeated more
than ``max_epochs`` times; what it cannot fill is shared out again by weight.
Inside a source, documents are ordered by a hash-random key; whole passes over
the source are taken first, and the last pass is cut where the running total of
words reaches the budget.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally.llm.stash import stash
from reeltally.llm.words import word_count

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
SEED = 20240601


def _key(seed: int):
    return F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """One row per source with its ``target`` words.

    ``sizes`` holds (source, source_size), one row per source, so its global
    windows sort as many rows as there are sources.  Weights go to the sources
    by code point, null last, and repeat.  With sources in order of how soon
    they run out, the common share per weight is the largest of the shares left
    after each exhausted prefix.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]),
        (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"),
    )
    shares = (
        sizes.withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("spent", F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, 0)) - F.col("most"))
        .withColumn("open", F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("share", F.max((F.col("total") - F.col("spent")) / F.col("open")).over(everything))
    )
    return shares.select(
        "source", "source_size", F.least("most", F.col("share") * F.col("weight")).alias("target")
    )


def _cuts(measured: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: ``passes`` over all of it, and the largest key of the last, partial pass.

    Keys are uniform, so their leading bits split every source, hot or not, into
    even ranges.  A running total over the ranges finds the one range where the
    budget ends, and only that range is sorted row by row.
    """
    bits = max(1, math.ceil(math.log2(max(measured.count(), 2)) / 2))
    ranged = measured.withColumn("part", F.shiftright("key", 64 - bits))
    ahead = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = targets.withColumn("passes", passes.cast("int")).withColumn(
        "rest", F.col("target") - F.col("passes") * F.col("source_size")
    )
    parts = (
        ranged.groupBy("source", "part")
        .agg(F.sum("size").alias("part_size"))
        .withColumn("part_ahead", F.sum("part_size").over(ahead) - F.col("part_size"))
    )
    edge = (
        parts.alias("p")
        .join(budgets.alias("b"), F.col("p.source").eqNullSafe(F.col("b.source")))
        .where(F.col("part_ahead") < F.col("rest"))
        .groupBy("p.source")
        .agg(F.max(F.struct("part", "part_ahead", "rest")).alias("edge"))
        .select("source", "edge.*")
    )
    inside = Window.partitionBy("r.source").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    # The document that straddles the budget is taken if at least half of it fits.
    fits = 2 * (F.col("rest") - F.col("ahead")) >= F.col("size")
    last = (
        ranged.alias("r")
        .join(edge.alias("e"), F.col("r.source").eqNullSafe(F.col("e.source")) & (F.col("r.part") == F.col("e.part")))
        .withColumn("ahead", F.col("part_ahead") + F.sum("size").over(inside) - F.col("size"))
        .groupBy("r.source", "r.part")
        .agg(F.max(F.when((F.col("ahead") < F.col("rest")) & fits, F.col("key"))).alias("key"))
        # Nothing of the range fits: everything before it is still taken.
        .select("source", F.coalesce("key", F.try_subtract(F.shiftleft("part", 64 - bits), F.lit(1))).alias("last_key"))
    )
    return (
        budgets.alias("b")
        .join(last.alias("l"), F.col("b.source").eqNullSafe(F.col("l.source")), "left")
        .select("b.source", "source_size", "target", "passes", "last_key")
    )


def _plan(docs: DataFrame, weights, max_epochs, seed) -> tuple[DataFrame, DataFrame]:
    measured = stash(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _key(seed).alias("key")), "mix-sizes"
    )
    sizes = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    return measured, stash(_cuts(measured, source_targets(sizes, weights, max_epochs)), "mix-cuts")


def _copies(key: str):
    return F.col("passes") + F.coalesce((F.col(key) <= F.col("last_key")).cast("int"), F.lit(0))


def mix_shares(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = SEED
) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` needs doc_id, text and source; other columns are ignored.  Returns
    doc_id, source, size (words), source_size, target, copies and taken (size
    times copies).  A null text has no words, a null source is a source of its
    own, and rows equal in doc_id and text are taken or left together.
    """
    measured, cuts = _plan(docs, weights, max_epochs, seed)
    joined = measured.alias("m").join(cuts.alias("c"), F.col("m.source").eqNullSafe(F.col("c.source")))
    return joined.withColumn("copies", _copies("key")).select(
        "doc_id", "m.source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = SEED
) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, each document as often as the mix takes it.

    The cut is a key per source, so the texts are filtered where they are read
    and never shuffled.
    """
    _, cuts = _plan(docs, weights, max_epochs, seed)
    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("from"), _key(seed).alias("key"))
    taken = rows.join(cuts, F.col("from").eqNullSafe(cuts["source"])).withColumn("copies", _copies("key"))
    return (
        taken.where("copies > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("row.*")
    )
