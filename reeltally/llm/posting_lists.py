"""Nearest neighbours by balanced posting lists.

Vectors are filed in lists of about equal size, and those near a border in the
lists on both sides of it.  A search walks a graph of the lists' centres, which
fits in memory, and reads every list whose centre is not much further away than
the nearest one.  How much further is learned from a sample, for the recall
asked for.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.llm.stash import stash

NEIGHBOURS = 10
RECALL = 0.99
# Vectors the lists are fitted on, at most; every vector is filed.
SAMPLE = 20_000
PER_LIST = 400
# A vector is also filed in lists whose centre is at most this many times as far as the nearest.
BORDER = 1.02
COPIES = 4
GRAPH_LINKS = 16
# Lists that are searched by one task, and the filed vectors and searches that it holds at most.
LISTS_TOGETHER = 16
BLOCK, SEARCHES = 16_384, 8_192
_CHUNK = 512
_PAIRS = 65_536


def _squares(x: np.ndarray) -> np.ndarray:
    return (x * x).sum(1)


def _apart(x: np.ndarray, row: np.ndarray, y: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Distances between the rows of x and of y with these numbers."""
    parts = [np.sqrt(_squares(x[row[i : i + _PAIRS]] - y[at[i : i + _PAIRS]])) for i in range(0, len(row), _PAIRS)]
    return np.concatenate(parts) if parts else np.zeros(0)


def _halves(x: np.ndarray, rows: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Cut rows into parts of at most ``size``, each time in the middle of their longest direction."""
    if len(rows) <= size:
        yield rows
        return
    part = x[rows] - x[rows].mean(0)
    along = np.ones(x.shape[1]) / math.sqrt(x.shape[1])
    for _ in range(8):
        along = part.T @ (part @ along)
        along /= max(np.linalg.norm(along), 1e-300)
    order = rows[np.argsort(part @ along, kind="stable")]
    yield from _halves(x, order[: len(order) // 2], size)
    yield from _halves(x, order[len(order) // 2 :], size)


@dataclass(frozen=True)
class ListIndex:
    centres: np.ndarray  # lists x dimensions
    links: np.ndarray  # lists x GRAPH_LINKS, each centre's nearest others
    entries: np.ndarray  # lists that every search starts from
    reach: float  # how many times as far as the nearest centre a searched list's centre may be

    def near(self, x: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Lists within ``reach`` of each row of ``x``: row numbers, lists and distances.

        All rows walk the graph at once, from every centre that is within reach
        of the nearest one seen so far to its neighbours.
        """
        n = len(x)
        distance = np.full((n, len(self.centres)), np.inf)
        row, at = np.repeat(np.arange(n), len(self.entries)), np.tile(self.entries, n)
        best = np.full(n, np.inf)
        while len(row):
            found = _apart(x, row, self.centres, at)
            distance[row, at] = found
            np.minimum.at(best, row, found)
            on = found <= reach * best[row]
            row, at = np.repeat(row[on], self.links.shape[1]), self.links[at[on]].ravel()
            fresh = np.unique((row * len(self.centres) + at)[np.isinf(distance[row, at])])
            row, at = np.divmod(fresh, len(self.centres))
        row, at = np.nonzero(distance <= reach * best[:, None])
        return row, at, distance[row, at]

    def file(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and the lists that hold them: the nearest, and others across a close border."""
        row, at, distance = self.near(x, BORDER)
        order = np.lexsort((distance, row))
        row, at = row[order], at[order]
        first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
        place = np.arange(len(row)) - np.repeat(first, np.diff(np.append(first, len(row))))
        return row[place < COPIES], at[place < COPIES]


def fit_lists(sample: np.ndarray, total: int, recall: float = RECALL, neighbours: int = NEIGHBOURS) -> ListIndex:
    """Lists for ``total`` vectors, fitted on some of them."""
    size = max(4, math.ceil(len(sample) * PER_LIST / max(total, 1)))
    centres = np.stack([sample[rows].mean(0) for rows in _halves(sample, np.arange(len(sample)), size)])
    apart = _squares(centres)[:, None] + _squares(centres) - 2 * centres @ centres.T
    np.fill_diagonal(apart, np.inf)
    links = np.argsort(apart, axis=1, kind="stable")[:, :GRAPH_LINKS]
    entries = np.unique(np.linspace(0, len(centres) - 1, math.ceil(math.sqrt(len(centres)))).astype(int))
    index = ListIndex(centres, links, entries, 1.0)
    return replace(index, reach=_needed_reach(index, sample, recall, neighbours))


def _needed_reach(index: ListIndex, sample: np.ndarray, recall: float, neighbours: int) -> float:
    """The reach at which searches in the sample find this share of the true neighbours."""
    filed = np.concatenate([np.stack(index.file(sample[i : i + _CHUNK])) + [[i], [0]] for i in range(0, len(sample), _CHUNK)], 1)
    holds = np.zeros((len(sample), len(index.centres)), bool)
    holds[filed[0], filed[1]] = True
    asked = np.linspace(0, len(sample) - 1, min(len(sample), 200)).astype(int)
    away = _squares(sample[asked])[:, None] + _squares(sample) - 2 * sample[asked] @ sample.T
    away[np.arange(len(asked)), asked] = np.inf
    true = np.argsort(away, axis=1, kind="stable")[:, : min(neighbours, max(len(sample) - 1, 1))]
    centre = np.sqrt(np.maximum(_squares(sample[asked])[:, None] + _squares(index.centres) - 2 * sample[asked] @ index.centres.T, 0))
    factor = centre / np.maximum(centre.min(1, keepdims=True), 1e-12)
    needed = np.where(holds[true], factor[:, None, :], np.inf).min(2)
    return float(np.quantile(needed, recall)) + 1e-6


def _stack(vectors: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, np.float64) for v in vectors])


def _deal(index: ListIndex, search: bool) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Every vector once per list that holds it, or once per group of lists that its search reads."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), _CHUNK):
                part = batch.iloc[i : i + _CHUNK]
                x = _stack(part.vector)
                if search:
                    row, at, distance = index.near(x, index.reach)
                    nearest = np.full(len(x), np.inf)
                    np.minimum.at(nearest, row, distance)
                    row, group = np.unique(np.stack([row, at // LISTS_TOGETHER]), axis=1)
                    yield part.iloc[row].assign(part=group, within=index.reach * nearest[row])
                else:
                    row, at = index.file(x)
                    yield part.iloc[row].assign(part=at // LISTS_TOGETHER, list=at)

    return run


def _closest(x: np.ndarray, y: np.ndarray, y_id: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and exact distances of the k rows of y nearest to the vector x, ties to the smaller id."""
    distance = np.where(y_id == own, np.inf, np.sqrt(_squares(y - x)))
    order = np.lexsort((y_id, distance))[:k]
    order = order[y_id[order] != own]
    return order, distance[order]


def _search(index: ListIndex, k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """The nearest vectors that a group of lists holds for each search in it."""

    def run(filed: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[np.ndarray, ...]] = []
        if len(filed) and len(asked):
            y, y_id, home = _stack(filed.vector), filed.vec_id.to_numpy(np.int64), filed.list.to_numpy()
            lists, place = np.unique(home, return_inverse=True)
            length = _squares(y)
            for i in range(0, len(asked), _CHUNK):
                part = asked.iloc[i : i + _CHUNK]
                x, x_id = _stack(part.vector), part.vec_id.to_numpy(np.int64)
                centre = np.sqrt(_squares_apart(x, index.centres[lists]))
                reads = centre <= part.within.to_numpy()[:, None] * (1 + 1e-9)
                rough = _squares(x)[:, None] + length - 2 * x @ y.T
                rough[~reads[:, place] | (x_id[:, None] == y_id)] = np.inf
                # Copies of a vector in several lists take places, so a few more are looked at.
                most = min(k * COPIES, len(y)) - 1
                limit = np.partition(rough, most, axis=1)[:, most] + 1e-9 * (_squares(x) + length.max())
                for j in range(len(x)):
                    near = np.flatnonzero((rough[j] <= limit[j]) & np.isfinite(rough[j]))
                    near = near[np.unique(y_id[near], return_index=True)[1]]
                    order, distance = _closest(x[j], y[near], y_id[near], x_id[j], k)
                    found.append((np.full(len(order), x_id[j]), y_id[near[order]], distance))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0)] * 3
        return pd.DataFrame(dict(zip(["query_id", "vec_id", "score"], columns)))

    return run


def _squares_apart(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.maximum(_squares(x)[:, None] + _squares(y) - 2 * x @ y.T, 0)


def nearest_vectors(embeddings: DataFrame, asked: Column, k: int = NEIGHBOURS, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest other rows found for every row that ``asked`` holds for.

    ``embeddings`` has vec_id and embedding.  Returns query_id, rank from 1 on,
    vec_id and score, the Euclidean distance; ties go to the smaller vec_id.
    About the share ``recall`` of the true neighbours is found.  Vectors that
    are null, empty, zero, or hold null or non-finite numbers take no part, nor
    do rows without a vec_id, and only vectors of equal length are compared.
    Rows that share a vec_id count as one row.
    """
    values = F.col("embedding").cast("array<double>")
    fine = F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    usable = F.col("vec_id").isNotNull() & fine & F.exists(values, lambda v: v != 0)
    rows = stash(embeddings.where(usable).select("vec_id", values.alias("vector"), asked.alias("asked")), "vectors")
    # Of equal vectors, the k + 1 smallest ids are enough for k neighbours of any of them.
    alike = Window.partitionBy("vector").orderBy("vec_id")
    candidates = rows.withColumn("n", F.dense_rank().over(alike)).where(F.col("n") <= k + 1).select("vec_id", "vector")
    candidates = stash(candidates, "candidates")
    found = rows.sparkSession.createDataFrame([], "query_id long, vec_id long, score double")
    for size, total in candidates.groupBy(F.size("vector")).count().collect():
        same = F.size("vector") == size
        found = found.unionByName(_found(candidates.where(same), rows.where(same & F.col("asked")), total, k, recall))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _found(candidates: DataFrame, queries: DataFrame, total: int, k: int, recall: float) -> DataFrame:
    """(query_id, vec_id, score): up to k neighbours from each group of lists, for vectors of one length."""
    sample = candidates.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("vector").toPandas()
    index = fit_lists(_stack(sample.vector), total, recall, k)
    filed = stash(candidates.mapInPandas(_deal(index, False), "vec_id long, vector array<double>, part int, list int"), "lists")
    seeks = queries.select("vec_id", "vector").mapInPandas(
        _deal(index, True), "vec_id long, vector array<double>, part int, within double"
    )
    seeks = stash(seeks, "searches")
    # A group with more vectors or searches than a task should hold is cut into blocks that all meet.
    held = filed.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    looked = seeks.groupBy("part").agg(F.ceil(F.count("*") / SEARCHES).cast("int").alias("turns"))
    cuts = stash(held.join(looked, "part"), "cuts")
    keys, number = ["part", "block", "turn"], F.xxhash64("vec_id")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    filed = filed.join(cuts, "part").select(
        "part", F.pmod(number, "blocks").cast("int").alias("block"), every("turns").alias("turn"), "list", "vec_id", "vector"
    )
    seeks = seeks.join(cuts, "part").select(
        "part", every("blocks").alias("block"), F.pmod(number, "turns").cast("int").alias("turn"), "within", "vec_id", "vector"
    )
    return filed.groupBy(*keys).cogroup(seeks.groupBy(*keys)).applyInPandas(
        _search(index, k), "query_id long, vec_id long, score double"
    )
