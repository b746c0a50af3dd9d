"""Splitting a corpus into shards of equal size that keep linked documents together.

Documents start in a shard by hash.  In rounds, each group of linked documents
moves to the shard where most of its members, or nearly most, already are, as
far as the shard's quota allows.  Documents without links then fill the gaps,
so the shards' row counts differ by one at most.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm.running import running_total
from reeltally.llm.stash import stash

SHARDS = 24
ROUNDS = 8
# Groups above this part of a shard move in the first rounds, while there is room.
LARGE = 8


def _at(values: list[int], index: Column) -> Column:
    return F.get(F.array(*[F.lit(v).cast("long") for v in values]), index)


def _per_shard(df: DataFrame, value: Column, n_shards: int) -> list[int]:
    found = dict(df.groupBy("shard").agg(value.cast("long")).collect())
    return [found.get(s) or 0 for s in range(n_shards)]


def _gather(groups: DataFrame, quota: int, n_shards: int, rounds: int) -> DataFrame | None:
    """Shards of whole groups: (link, piece, shard).

    ``groups`` has the members of each group in each shard: (link, piece, shard, n, members).
    """
    room = [quota] * n_shards
    moved, open_groups = None, groups
    for turn in range(rounds):
        if open_groups.isEmpty():
            break
        ready = open_groups.where(F.col("members") > quota / LARGE) if turn < rounds // 2 else open_groups
        if turn >= rounds - 2:
            # What is left found no room near its members; any shard with room will do.
            free = [s for s in range(n_shards) if room[s] > 1] or [0]
            pick = F.pmod(F.xxhash64("link", "piece", F.lit(turn)), F.lit(len(free))).cast("int")
            ready = ready.withColumn("shard", _at(free, pick).cast("int"))
        fits = ready.where(F.col("members") <= _at(room, F.col("shard")))
        pull = F.struct("n", F.xxhash64("link", "piece", "shard", F.lit(turn)))
        wishes = stash(
            fits.groupBy("link", "piece").agg(F.max_by("shard", pull).alias("shard"), F.first("members").alias("members"))
            .withColumn("order", F.xxhash64("link", "piece")), "shard-wishes",
        )
        # Large groups first; equal sizes in hash order.
        size_class = F.floor(F.log2("members")).cast("long")
        part = -size_class * 4096 + F.shiftright("order", 53)
        ordered = running_total(
            wishes.withColumn("size_class", -size_class), "shard", part, ["size_class", "order", "link"], F.col("members"), "ahead"
        )
        placed = stash(
            ordered.where(F.col("ahead") + F.col("members") <= _at(room, F.col("shard"))).select("link", "piece", "shard", "members"),
            "shard-moves",
        )
        taken = _per_shard(placed, F.sum("members"), n_shards)
        if not any(taken):
            continue
        room = [r - t for r, t in zip(room, taken)]
        moved = placed if moved is None else moved.unionByName(placed)
        open_groups = open_groups.join(placed.select("link", "piece"), ["link", "piece"], "left_anti")
    return moved


def shard_documents(docs: DataFrame, n_shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """Shard and slot of every row of ``docs`` (doc_id, text); documents with equal texts are linked.

    Returns doc_id, size (UTF-8 bytes plus 8), text_crc32, shard and slot, which
    counts from 0 without gaps.  A null text counts as empty.  A group that is
    larger than a shard is cut into as few pieces as fit.  A group that finds no
    room stays where its documents started.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stash(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b")).alias("link"),
            F.xxhash64("doc_id").alias("key"),
        ),
        "shard-rows",
    )
    total = rows.count()
    quota = max(total // n_shards, 1)
    members = rows.groupBy("link").agg(F.count("*").alias("members")).where("members > 1")
    # Hashed pieces differ a little in size; a twentieth to spare lets them fit.
    pieces = F.when(F.col("members") > quota, F.ceil(F.col("members") / (0.95 * quota))).otherwise(1)
    start = F.pmod("key", F.lit(n_shards)).cast("int")
    linked = rows.join(members, "link", "left").withColumn(
        "piece", F.when(F.col("members").isNotNull(), F.pmod(F.xxhash64("key"), pieces)).cast("long")
    )
    linked = stash(linked.withColumn("shard", start).drop("members"), "shard-links")
    counts = linked.where("piece is not null").groupBy("link", "piece", "shard").agg(F.count("*").alias("n"))
    sizes = counts.groupBy("link", "piece").agg(F.sum("n").alias("members"))
    moved = _gather(stash(counts.join(sizes, ["link", "piece"]), "shard-groups"), quota, n_shards, rounds)

    state = linked.withColumn("gathered", F.lit(False))
    if moved is not None:
        goals = moved.select("link", "piece", F.col("shard").alias("goal"))
        state = linked.join(goals, ["link", "piece"], "left").select(
            "doc_id", "size", "text_crc32", "key", F.coalesce("goal", "shard").alias("shard"), F.col("goal").isNotNull().alias("gathered")
        )
    state = stash(state.select("doc_id", "size", "text_crc32", "key", "shard", "gathered"), "shard-state")
    return _level(state, total, n_shards)


def _level(state: DataFrame, total: int, n_shards: int) -> DataFrame:
    """Number the rows of each shard, and move those beyond its quota to shards below theirs.

    Rows of gathered groups are numbered first, so the rows that move are, where
    possible, documents without links.
    """
    quota = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    held = _per_shard(state, F.count("*"), n_shards)
    kept = [min(h, q) for h, q in zip(held, quota)]
    over, under = [0], [0]
    for s in range(n_shards):
        over.append(over[-1] + held[s] - kept[s])
        under.append(under[-1] + quota[s] - kept[s])
    bits = max(1, math.ceil(math.log2(max(total, 2)) / 2))
    late = F.when(F.col("gathered"), 0).otherwise(1)
    part = late * 2 ** (bits + 1) + F.shiftright("key", 64 - bits)
    ranked = running_total(state.withColumn("late", late), "shard", part, ["late", "key", "doc_id", "text_crc32"], F.lit(1), "rank")
    shard = F.col("shard")
    spare = _at(over, shard) + F.col("rank") - _at(quota, shard)
    stays = F.col("rank") < _at(quota, shard)
    bounds = F.array(*[F.lit(u).cast("long") for u in under[1:]])
    target = F.when(stays, shard).otherwise(F.size(F.filter(bounds, lambda b: b <= F.col("spare"))))
    return (
        ranked.withColumn("spare", spare)
        .withColumn("target", target)
        .select(
            "doc_id", "size", "text_crc32", F.col("target").cast("int").alias("shard"),
            F.when(stays, F.col("rank"))
            .otherwise(_at(kept, F.col("target")) + F.col("spare") - _at(under, F.col("target")))
            .alias("slot"),
        )
    )
