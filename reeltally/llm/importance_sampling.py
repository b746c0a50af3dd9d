"""Drawing documents that resemble a target text collection.

Every document is scored by how much more frequent its words are in the target
than in the corpus, plus seeded noise that turns the highest scores into a
weighted random sample without replacement.  Ranks come from a radix sort over
blocks of rows: each pass counts one digit of the key per block, turns the
counts into offsets, and moves every row to its place, keeping the order of
equal digits.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.llm.stash import stash

BUCKETS = 10_000
LONGEST_RUN = 1
SEED = 2024
MIN_WORDS = 20
SHARE = (10, 100)

# Letters and digits stay, A to Z in lower case; all other ASCII characters part words.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
# Rows a task sorts at once, and bits of the key sorted by in one pass.
BLOCK_BITS, DIGIT_BITS = 15, 12


def features(text: bytes, longest: int = LONGEST_RUN) -> tuple[int, list[bytes]]:
    """Number of words of a UTF-8 text, and its runs of up to ``longest`` words."""
    words = text.translate(_WORD_BYTES).split()
    runs = words.copy() if longest > 1 else words
    for n in range(2, longest + 1):
        runs += map(b" ".join, zip(*(words[i:] for i in range(n))))
    return len(words), runs


def _bucket_lists(texts: pa.Array, buckets: int, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist():
        n_words, runs = features(text, longest)
        yield n_words, np.fromiter(map(crc32, runs), np.int64, len(runs)) % buckets


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> np.ndarray:
    """How many features of the column ``text`` fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, found in _bucket_lists(batch.column("text"), buckets, longest):
                np.add.at(total, found, 1)
        yield pa.RecordBatch.from_pydict({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    counted = texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    counts = np.zeros(buckets, np.int64)
    for bucket, n in counted:
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed shares in the target and in the corpus."""
    s, t, size = corpus.astype(float), target.astype(float), len(corpus)
    ratio = (t + 1) * (s.sum() + size) / ((s + 1) * (t.sum() + size))
    return np.floor(1000 * np.array([math.log(r) for r in ratio])).astype(np.int64)


def _noise(seed: int) -> Column:
    """Thousandths of a Gumbel variate that depends on the seed and doc_id only."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((drawn + 0.5) / F.lit(4294967296.0)))).cast("long")


def _digits(rows: DataFrame, keys: list[str]) -> list[Column]:
    """Digits of the composite key, the last one first.

    Keys are read as unsigned numbers.  Leading bits that are the same in all
    rows can't change the order and get no digit.
    """
    spans = rows.agg(*[F.bit_or(k).bitwiseXOR(F.bit_and(k)).alias(k) for k in keys]).first()
    digits = []
    for key in reversed(keys):
        width = ((spans[key] or 0) % (1 << 64)).bit_length()
        passes = math.ceil(width / DIGIT_BITS)
        for i in range(passes):
            bits = math.ceil(width / passes)
            digits.append(F.shiftrightunsigned(key, i * bits).bitwiseAND(F.lit((1 << bits) - 1)).cast("int"))
    return digits


def _move(columns: list[str]) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Give each row of a block the place after all smaller digits and all equal ones before it."""

    def run(rows: pd.DataFrame, starts: pd.DataFrame) -> pd.DataFrame:
        slot = (rows.place & ((1 << BLOCK_BITS) - 1)).to_numpy(np.uint16)
        rows = rows.iloc[np.argsort(slot, kind="stable")]
        digit = rows.digit.to_numpy(np.uint16)
        order = np.argsort(digit, kind="stable")
        counts = np.bincount(digit)
        within = np.empty(len(rows), np.int64)
        within[order] = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
        start = np.zeros(len(counts), np.int64)
        start[starts.digit] = starts.start
        return rows.assign(place=start[digit] + within)[columns]

    return run


def radix_ranks(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Replace ``place``, a unique number of each row, by its rank from 0 on by ``keys``.

    ``rows`` must be a stored table without nulls in ``keys``, which are long
    columns that sort as unsigned numbers.  Rows with equal keys keep their order.
    """
    schema, columns = rows.schema, rows.columns
    # One pass by a constant digit numbers the rows without gaps.
    for digit in _digits(rows, keys) or [F.lit(0)]:
        dealt = rows.withColumn("block", F.shiftright("place", BLOCK_BITS)).withColumn("digit", digit)
        counts = stash(dealt.groupBy("digit", "block").agg(F.count("*").alias("n")), "digit-counts")
        totals = counts.groupBy("digit").agg(F.sum("n").alias("total"))
        # As many rows as a digit has values.
        before = F.sum("total").over(Window.partitionBy().orderBy("digit")) - F.col("total")
        ahead = F.sum("n").over(Window.partitionBy("digit").orderBy("block")) - F.col("n")
        starts = counts.join(totals.select("digit", before.alias("before")), "digit").select(
            "digit", "block", (F.col("before") + ahead).alias("start")
        )
        moved = dealt.groupBy("block").cogroup(starts.groupBy("block")).applyInPandas(_move(columns), schema)
        rows = stash(moved, "radix-pass")
    return rows


def score_documents(
    docs: DataFrame, target: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST_RUN, seed: int = SEED
) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) of every row of ``docs`` (doc_id, text).

    ``target`` has a column text.  A null text has no words and weight 0.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(n, len(f), gains[f].sum()) for n, f in _bucket_lists(batch.column("text"), buckets, longest)]
            columns = [pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_words", "n_features", "weight"])

    schema = "doc_id long, n_words long, n_features long, weight long"
    return docs.select("doc_id", "text").mapInArrow(run, schema).withColumn("score", F.col("weight") + _noise(seed))


def draw_like_target(
    docs: DataFrame, target: DataFrame, share: tuple[int, int] = SHARE, min_words: int = MIN_WORDS, **scoring
) -> DataFrame:
    """Every document with its score and, if it is drawn, its rank from 1 on.

    Of the documents with at least ``min_words`` words, the fraction ``share``
    (a numerator and a denominator, rounded down) with the highest scores is
    drawn; ties go to the smaller doc_id, and documents without one come last.
    Returns doc_id, n_features, weight, score and rank, one row per row of
    ``docs``; repeated rows are ranked one after the other.
    """
    scored = stash(score_documents(docs, target, **scoring).withColumn("place", F.monotonically_increasing_id()), "scores")
    able = scored.where(F.col("n_words") >= min_words)
    n, highest = able.agg(F.count("*"), F.max("score")).first()
    keyed = able.select(
        "place", "doc_id", "n_features", "weight", "score",
        (F.lit(highest).cast("long") - F.col("score")).alias("behind"),
        # With its sign bit turned over, a signed number sorts as an unsigned one.
        F.coalesce(F.col("doc_id").bitwiseXOR(F.lit(-(1 << 63))), F.lit(-1)).alias("id_key"),
    )
    ranked = radix_ranks(keyed, ["behind", "id_key"])
    drawn = n * share[0] // share[1]
    rank = F.when(F.col("place") < drawn, F.col("place") + 1)
    columns = ["doc_id", "n_features", "weight", "score"]
    rest = scored.where(F.col("n_words") < min_words).select(*columns, F.lit(None).cast("long").alias("rank"))
    return ranked.select(*columns, rank.alias("rank")).unionByName(rest)
