"""Near-duplicate documents by word shingles.

Documents are compared by their runs of five words.  ProbMinHash signatures
estimate the probability Jaccard similarity of the shingles, once with equal
weights and once weighted by how often each occurs.  Documents that agree in a
band of either signature become candidates, and the exact Jaccard similarity of
their shingle sets decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm.components import components
from reeltally.llm.stash import stash
from reeltally.llm.text_hash import chunks, mix, words

SHINGLE = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 25, 5
# A prime number of registers lets every shingle visit each of them once, in its own order.
REGISTERS = 127
# Shingles of the documents that one task compares with each other.
BLOCK_SHINGLES = 1_000_000

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, rows, row, shingle, count): the distinct shingles of each text, sorted.

    A text of one to four words has one shingle, the whole text.
    """
    for chunk in chunks(texts):
        found = words(chunk)
        row, n = found.row, len(found.row)
        word = found.hash(found.start, found.end)
        pad = np.full(SHINGLE - 1, -1)
        ahead = np.concatenate([row, pad])
        value = word.copy()
        for k in range(1, SHINGLE):
            following = np.concatenate([word[k:], np.zeros(min(k, n), np.uint64)])
            value = mix(value) + np.where(ahead[k : n + k] == row, following, np.uint64(0))
        whole = ahead[SHINGLE - 1 : n + SHINGLE - 1] == row
        whole |= (np.concatenate([[-1], row[:-1]])[:n] != row) & ~whole
        row, value = row[whole].astype(np.uint16), mix(value[whole])
        order = np.argsort(value)
        order = order[np.argsort(row[order], kind="stable")]
        row, value = row[order], value[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
        at = np.flatnonzero(new)
        yield chunk.first, chunk.n_rows, row[at].astype(np.int64), value[at], np.diff(np.append(at, len(row)))


def prob_min_hash(n_rows: int, row: np.ndarray, value: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Signatures (rows x REGISTERS) of weighted sets.

    Two rows agree in a register with the probability Jaccard similarity of
    their sets.  Each element sends ever later arrivals to the registers, at a
    rate in proportion to its weight; a register keeps the element that arrived
    first.  An element stops once it can't be first anywhere.
    """
    # Time in the upper half, element in the lower: the least number is the first arrival.
    first = np.full(n_rows * REGISTERS, np.uint64(0x7F800000 << 32))
    prime = np.uint64(REGISTERS)
    register = mix(value ^ _GOLDEN) % prime
    step = mix(value + _GOLDEN) % np.uint64(REGISTERS - 1) + np.uint64(1)
    element, time = value & np.uint64(0xFFFFFFFF), np.zeros(len(value))
    weight = weight.astype(float)
    for turn in range(REGISTERS):
        if not len(value):
            break
        random = (mix(value + np.uint64((turn + 2) * int(_GOLDEN) % 2**64)) >> np.uint64(11)).astype(float)
        time = time - np.log((random + 0.5) * 2.0**-53) / (weight * (REGISTERS - turn))
        arrival = (time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | element
        np.minimum.at(first, row * REGISTERS + register.astype(np.int64), arrival)
        register = (register + step) % prime
        latest = first.reshape(-1, REGISTERS).max(1)
        on = arrival < latest[row]
        row, value, weight, time, element, register, step = (
            a[on] for a in (row, value, weight, time, element, register, step)
        )
    return first.reshape(-1, REGISTERS) & np.uint64(0xFFFFFFFF)


def _bands(signature: np.ndarray) -> np.ndarray:
    bands = np.zeros((len(signature), BANDS), np.uint64)
    for k in range(BAND_ROWS):
        bands = mix(bands + signature[:, k : BANDS * BAND_ROWS : BAND_ROWS] + _GOLDEN)
    return mix(bands + np.arange(1, BANDS + 1, dtype=np.uint64))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id")
        for start, n_rows, row, value, count in shingles(batch.column("text")):
            # Without a repeated shingle both signatures are the same, and one is enough.
            used = np.ones((n_rows, 2), bool)
            used[:, 1] = np.bincount(row[count > 1], minlength=n_rows) > 0
            again = used[row, 1]
            place = np.cumsum(used[:, 1]) - 1
            bands = np.zeros((n_rows, 2, BANDS), np.uint64)
            bands[:, 0] = _bands(prob_min_hash(n_rows, row, value, np.ones(len(row))))
            bands[used[:, 1], 1] = _bands(prob_min_hash(used[:, 1].sum(), place[row[again]], value[again], count[again]))
            ends = np.cumsum(used.sum(1) * BANDS)
            sets = [np.zeros(n_rows, np.uint64) for _ in range(2)]
            for total, salt in zip(sets, (np.uint64(1), np.uint64(2))):
                np.add.at(total, row, mix(value + salt))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": ids.slice(start, n_rows),
                    "n_shingles": np.bincount(row, minlength=n_rows),
                    "set_a": sets[0].view(np.int64),
                    "set_b": sets[1].view(np.int64),
                    "bands": pa.ListArray.from_arrays(
                        np.append(0, ends).astype(np.int32), bands[used].view(np.int64).ravel()
                    ),
                }
            )


def link_sets(row: np.ndarray, value: np.ndarray, n_rows: int, similarity: float) -> np.ndarray:
    """Component of every row when sets with at least this Jaccard similarity are linked.

    ``row`` and ``value`` list the distinct elements of each set, in order of row.
    """
    size = np.bincount(row, minlength=n_rows)
    start = np.concatenate([[0], np.cumsum(size)])
    _, code = np.unique(value, return_inverse=True)
    order = np.argsort(code, kind="stable")
    holder, first = row[order], np.concatenate([[0], np.cumsum(np.bincount(code))])
    label = np.arange(n_rows)
    for i in range(1, n_rows):
        own = code[start[i] : start[i + 1]]
        n = first[own + 1] - first[own]
        at = np.arange(n.sum()) + np.repeat(first[own] - np.concatenate([[0], np.cumsum(n)[:-1]]), n)
        shared = np.bincount(holder[at], minlength=n_rows)[:i]
        near = shared >= similarity * (size[i] + size[:i] - shared) - 1e-9
        linked = np.unique(label[:i][near & (shared > 0)])
        if len(linked):
            label[np.isin(label, linked)] = linked[0]
            label[i] = linked[0]
    return label


def _verify(similarity: float):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc_id", ignore_index=True)
        rows, values = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for start, _, row, value, _ in shingles(pa.array(group.text, pa.large_string())):
            rows.append(row + start)
            values.append(value)
        label = link_sets(np.concatenate(rows), np.concatenate(values), len(group), similarity)
        linked = label != np.arange(len(group))
        ids = group.doc_id.to_numpy()
        return pd.DataFrame({"doc_id": ids[linked], "other": ids[label[linked]]})

    return run


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Class of near-duplicates of every row of ``docs`` (doc_id, text).

    Returns doc_id, class_id (the smallest doc_id reachable over links) and
    kept, true for one document of each class.  Texts are linked when the
    Jaccard similarity of their shingle sets is at least ``similarity``.
    Documents without a word, null texts among them, are linked with nothing.
    Rows that share a doc_id share its class.  Rows without a doc_id are compared
    with nothing: they are kept and have no class.

    Documents with equal shingles are handled as one.  Candidates that hang
    together are compared in blocks of bounded size, each with each, and every
    block reports one link per document at most, so large groups never turn
    into a table of pairs.
    """
    text = docs.select("doc_id", "text")
    signed = stash(
        text.mapInArrow(_sign, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"), "signatures"
    )
    wordy = signed.where("n_shingles > 0 and doc_id is not null")
    leaders = stash(
        wordy.groupBy("set_a", "set_b").agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("lead"))
        .select("set_a", "set_b", "lead.*"), "distinct-sets",
    )
    banded = leaders.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("other"), F.max("doc_id").alias("last")).where("other < last")
    candidates = components(banded.join(shared, "band").select("doc_id", "other"))
    roots = candidates.select(F.col("component").alias("vertex"), "component").distinct()
    members = leaders.join(candidates.unionByName(roots), leaders.doc_id == F.col("vertex")).select(
        "doc_id", "component", "n_shingles"
    )
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    placed = (
        members.join(blocks, "component")
        .withColumn("own", own)
        .withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("doc_id", "component", F.least("own", "met").alias("left"), F.greatest("own", "met").alias("right"))
    )
    links = (
        text.join(stash(placed, "blocks"), "doc_id")
        .groupBy("component", "left", "right")
        .applyInPandas(_verify(similarity), "doc_id long, other long")
    )
    classes = components(links)
    lead = leaders.select("set_a", "set_b", F.col("doc_id").alias("lead")).join(
        classes, F.col("lead") == F.col("vertex"), "left"
    ).select("set_a", "set_b", F.coalesce("component", "lead").alias("class_id"))
    known = signed.select("doc_id", "n_shingles", "set_a", "set_b").join(lead, ["set_a", "set_b"], "left")
    grouped = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    class_id = F.when(grouped, F.col("class_id")).otherwise(F.col("doc_id"))
    return known.select("doc_id", class_id.alias("class_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True))
    )


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one row of each class of near-duplicates, the one with the smallest doc_id.

    Every row counts by itself, so one stays of rows that share a doc_id and a
    text, and rows without a doc_id are compared like any other.  Most rows
    stay, so the join is with the few that go.
    """
    # Longer than every column's name, so it is none of them.
    key = "row" + "_" * max(map(len, docs.columns))
    # Written once, because numbers given anew could differ.
    rows = stash(docs.withColumn(key, F.monotonically_increasing_id()), "numbered-documents")
    classes = near_duplicates(rows.select(F.col(key).alias("doc_id"), "text"), similarity)
    known = stash(
        rows.select(key, "doc_id").join(classes.select(F.col("doc_id").alias(key), "class_id"), key), "document-classes"
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnumbered"), "doc_id", F.col(key).alias("row")))
    stays = (
        known.groupBy("class_id").agg(first.alias("first"), F.count("*").alias("n")).where("n > 1")
        .select("class_id", F.col("first.row").alias("stays"))
    )
    gone = known.join(stays, "class_id").where(F.col(key) != F.col("stays")).select(key)
    return rows.join(stash(gone, "dropped-documents"), key, "left_anti").drop(key)
