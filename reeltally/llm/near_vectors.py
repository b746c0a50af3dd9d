"""Near-duplicate embeddings by product quantisation.

Vectors are filed in inverted lists around coarse centroids, with their
residuals coded in subspaces.  Each vector is looked up in its closest lists,
and in every other one that is nearly as close, so a dense group gets as many
lists as it needs: distances to the coded vectors come from tables, and a pair
that could be near enough is checked by its exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm.components import components
from reeltally.llm.stash import stash

COSINE = 0.9
# Vectors the index is fitted on, at most; every vector is indexed.
SAMPLE = 20_000
PER_LIST = 32
# A vector is looked up in this many lists at least, and in all whose centroid
# has this share of the closest one's cosine.
PROBES, AS_CLOSE = 24, 0.8
CODES = 64
SUBSPACE = 8
# Indexed vectors, and vectors looked up, in one task's group.
BLOCK, LOOKUPS = 4_096, 32_768
# More than single precision can be off in a bound.
ROUNDING = 1e-3


@dataclass(frozen=True)
class VectorIndex:
    centroids: np.ndarray  # lists x dimensions, unit length
    books: np.ndarray  # subspaces x CODES x SUBSPACE
    least: np.ndarray  # the smallest cosine of a list's vectors to its centroid
    exact: bool = False  # look in every list that can hold a near vector, however far away

    def padded(self, x: np.ndarray) -> np.ndarray:
        """Vectors cut into subspaces: rows x subspaces x SUBSPACE."""
        n, width = len(x), self.books.shape[0] * SUBSPACE
        return np.pad(x, ((0, 0), (0, width - x.shape[1]))).reshape(n, -1, SUBSPACE)

    def code(self, x: np.ndarray, home: np.ndarray) -> np.ndarray:
        """Codes of the residuals of unit vectors in their home lists."""
        parts = self.padded(x - self.centroids[home])
        return np.stack(
            [np.argmin((b * b).sum(1) - 2 * parts[:, m] @ b.T, axis=1) for m, b in enumerate(self.books)], axis=1
        ).astype(np.uint8)

    def decode(self, codes: np.ndarray, home: np.ndarray) -> np.ndarray:
        parts = np.concatenate([b[codes[:, m]] for m, b in enumerate(self.books)], axis=1)
        return self.centroids[home] + parts[:, : self.centroids.shape[1]]

    def within(self, x: np.ndarray, home: np.ndarray, reach: np.ndarray, lists: np.ndarray, cosine: float) -> np.ndarray:
        """Whether each of ``x`` is looked up in each list: rows x lists.

        ``reach`` is the cosine to a centroid from which on a list is read.  An
        exact search goes by bounds instead: a vector is at least as far from x
        as the border between their two lists, and no further from its centroid
        than the list's furthest.  Lists before a vector's own are left out:
        their vectors look in this one.
        """
        own, other = self.centroids[home], self.centroids[lists]
        near = x @ other.T
        if not self.exact:
            return (near >= reach[:, None] - ROUNDING) & (lists >= home[:, None])
        apart = np.sqrt(np.maximum((own * own).sum(1)[:, None] + (other * other).sum(1) - 2 * own @ other.T, 0))
        border = (x * own).sum(1)[:, None] - near <= math.sqrt(2 - 2 * cosine) * apart + ROUNDING
        angle = np.arccos(np.clip(self.least[lists], -1, 1)) + math.acos(cosine)
        return border & (near >= np.cos(np.minimum(angle, math.pi)) - ROUNDING) & (lists >= home[:, None])


def _means(x: np.ndarray, k: int, rounds: int, seed: int) -> np.ndarray:
    """k-means centres; a centre that loses all its points stays where it was."""
    centres = x[np.random.default_rng(seed).permutation(len(x))[:k]].copy()
    for _ in range(rounds):
        half = (centres * centres).sum(1) / 2
        home = np.concatenate([np.argmax(x[i : i + 2048] @ centres.T - half, axis=1) for i in range(0, len(x), 2048)])
        n = np.bincount(home, minlength=len(centres))
        order = np.argsort(home, kind="stable")
        full = np.flatnonzero(n)
        centres[full] = np.add.reduceat(x[order], (np.cumsum(n) - n)[full], axis=0) / n[full, None]
    return centres


def fit_index(sample: np.ndarray, total: int) -> VectorIndex:
    """An index for ``total`` unit vectors, fitted on some of them."""
    lists = max(1, min(total // PER_LIST, len(sample) // 4))
    centroids = _means(sample, lists, 4, 1)
    centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
    centroids = centroids[np.argsort(_order(centroids), kind="stable")]
    subspaces = math.ceil(sample.shape[1] / SUBSPACE)
    index = VectorIndex(centroids, np.zeros((subspaces, 1, SUBSPACE), np.float32), np.full(len(centroids), -1.0))
    home = _nearest(index, sample)[0]
    parts = index.padded(sample - centroids[home])
    books = [_means(parts[:, m], min(CODES, len(sample)), 6, m) for m in range(subspaces)]
    return replace(index, books=np.stack(books).astype(np.float32))


def _nearest(index: VectorIndex, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The list nearest to each vector, the cosine to its centroid, and the least one of lists to look in."""
    home, cosine, reach = np.zeros(len(x), np.int64), np.zeros(len(x), np.float32), np.zeros(len(x), np.float32)
    last = max(len(index.centroids) - PROBES, 0)
    for i in range(0, len(x), 1024):
        near = x[i : i + 1024] @ index.centroids.T
        part = slice(i, i + 1024)
        home[part], cosine[part] = near.argmax(1), near.max(1)
        reach[part] = np.minimum(np.partition(near, last, axis=1)[:, last], AS_CLOSE * cosine[part])
    return home, cosine, reach


def _stack(vectors: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, np.float64) for v in vectors])


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _file(index: VectorIndex):
    """Home list, cosine to its centroid and residual codes of every vector."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = _unit(_stack(batch.vector)).astype(np.float32)
                home, near, reach = _nearest(index, x)
                codes = [c.tobytes() for c in index.code(x, home)]
                yield pd.DataFrame({"id": batch.id, "home": home, "near": near, "reach": reach, "code": codes, "vector": batch.vector})

    return run


def _seek(index: VectorIndex, first: np.ndarray, cosine: float):
    """Groups to look in for every vector; ``first`` has the first list of each group."""
    lists = np.arange(len(index.centroids))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 1024):
                part = batch[i : i + 1024]
                x = _unit(_stack(part.vector)).astype(np.float32)
                within = index.within(x, part.home.to_numpy(), part.reach.to_numpy(), lists, cosine)
                row, group = np.nonzero(np.logical_or.reduceat(within, first, axis=1))
                yield pd.DataFrame({"id": part.id.to_numpy()[row], "group": group})

    return run


def _star(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that hold the same rows together as the matrix ``linked``, two per row or column at most."""
    own, other = left.copy(), right.copy()
    none = np.iinfo(np.int64).max
    while True:
        new_other = np.minimum(other, np.where(linked, own[:, None], none).min(0))
        new_own = np.minimum(own, np.where(linked, new_other[None, :], none).min(1))
        if (new_own == own).all() and (new_other == other).all():
            break
        own, other = new_own, new_other
    return np.concatenate([left, right]), np.concatenate([own, other])


def _search(index: VectorIndex, cosine: float):
    """Links between the indexed vectors of a group and those looked up in it."""
    reach = math.sqrt(2 - 2 * cosine)

    def run(group: pd.DataFrame) -> pd.DataFrame:
        filed, looked = group[group.indexed], group[~group.indexed]
        found_id, found_n, link_a, link_b = [], [], [], []
        if len(filed) and len(looked):
            y, x = _unit(_stack(filed.vector)), _unit(_stack(looked.vector))
            home, x_home = filed.home.to_numpy(), looked.home.to_numpy()
            y_id, x_id = filed.id.to_numpy(np.int64), looked.id.to_numpy(np.int64)
            y_n, x_n = filed.copies.to_numpy(np.int64), looked.copies.to_numpy(np.int64)
            codes = np.frombuffer(b"".join(filed.code), np.uint8).reshape(len(filed), -1)
            coded = index.decode(codes, home)
            # No vector is further from its code than this, so none within reach is missed.
            slack = np.linalg.norm(y - coded, axis=1) + 1e-4
            length = (coded * coded).sum(1)
            single, x_reach = x.astype(np.float32), looked.reach.to_numpy()
            parts = index.padded(single)
            for h in np.unique(home):
                member = np.flatnonzero(home == h)
                asking = np.flatnonzero(index.within(single, x_home, x_reach, np.array([h]), cosine)[:, 0])
                for i in range(0, len(asking), 1024):
                    q = asking[i : i + 1024]
                    inner = (x[q] @ index.centroids[h])[:, None].repeat(len(member), 1)
                    for m, book in enumerate(index.books):
                        inner += (parts[q, m] @ book.T)[:, codes[member, m]]
                    distance = np.sqrt(np.maximum(1 + length[member] - 2 * inner, 0))
                    maybe = (distance <= reach + slack[member]) & (x_id[q][:, None] != y_id[member])
                    a, b = np.flatnonzero(maybe.any(1)), np.flatnonzero(maybe.any(0))
                    if not len(a):
                        continue
                    q, at = q[a], member[b]
                    linked = maybe[np.ix_(a, b)] & (x[q] @ y[at].T >= cosine)
                    # Only pairs within a list are found from both sides, and counted on each by its own search.
                    once = linked & (x_home[q] != h)[:, None]
                    found_id += [x_id[q], y_id[at]]
                    found_n += [linked @ y_n[at], x_n[q] @ once]
                    ends = _star(linked, x_id[q], y_id[at])
                    link_a.append(ends[0])
                    link_b.append(ends[1])
        if not found_id:
            return pd.DataFrame({"id": [], "other": [], "n": []}).astype("int64")
        ids, n = np.concatenate(found_id), np.concatenate(found_n)
        a, b = np.concatenate(link_a), np.concatenate(link_b)
        out = pd.DataFrame({"id": np.append(ids, a), "other": np.append(ids, b), "n": np.append(n, np.zeros(len(a), np.int64))})
        return out[(out.n > 0) | (out.id != out.other)].groupby(["id", "other"], as_index=False).n.sum()

    return run


def _groups(filed: DataFrame, index: VectorIndex, cosine: float) -> DataFrame:
    """Vectors where they are filed and where they are looked up, in groups of bounded size.

    Small lists share a group.  A list with more than BLOCK vectors, or with
    more than LOOKUPS vectors to look up, is cut into blocks that all meet.
    The counts on the driver have one entry per list.
    """
    members = np.zeros(len(index.centroids), np.int64)
    for home, n in filed.groupBy("home").count().collect():
        members[home] = n
    group = np.zeros(len(members), np.int64)
    total, number = 0, 0
    for i in range(len(members)):
        if total and total + members[i] > BLOCK:
            total, number = 0, number + 1
        group[i] = number
        total += members[i]
    spread = filed.sparkSession.createDataFrame([(int(i), int(g)) for i, g in enumerate(group)], "list int, group int")
    spread = stash(spread, "vector-groups")
    sizes = np.bincount(group, members)
    first = np.unique(group, return_index=True)[1]
    seeks = stash(filed.select("id", "home", "reach", "vector").mapInPandas(_seek(index, first, cosine), "id long, group int"), "vector-seeks")
    asked = np.zeros(len(sizes), np.int64)
    for g, n in seeks.groupBy("group").count().collect():
        asked[g] = n
    cut = [(int(g), max(1, math.ceil(s / BLOCK)), max(1, math.ceil(a / LOOKUPS))) for g, (s, a) in enumerate(zip(sizes, asked))]
    cuts = stash(filed.sparkSession.createDataFrame(cut, "group int, blocks int, turns int"), "vector-cuts")
    part = F.xxhash64("id")
    indexed = (
        filed.join(spread, filed.home == spread.list).join(cuts, "group")
        .withColumn("block", F.pmod(part, "blocks").cast("int"))
        .withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1)))
        .withColumn("indexed", F.lit(True))
    )
    asking = (
        filed.join(seeks, "id").join(cuts, "group")
        .withColumn("turn", F.pmod(part, "turns").cast("int"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("indexed", F.lit(False))
    )
    columns = ["group", "block", "turn", "indexed", "id", "copies", "home", "reach", "code", "vector"]
    return indexed.select(columns).unionByName(asking.select(columns))


def _order(centroids: np.ndarray) -> np.ndarray:
    """A place on a line for each list, close for lists that are near each other."""
    leaders = _means(centroids, max(1, int(math.sqrt(len(centroids)))), 4, 2)
    home = np.argmax(centroids @ leaders.T - (leaders * leaders).sum(1) / 2, axis=1)
    return home.astype(np.int64)


def near_vectors(embeddings: DataFrame, cosine: float = COSINE, exact: bool = False) -> DataFrame:
    """Links between all rows of ``embeddings`` (vec_id, embedding) with at least this cosine.

    Returns vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id reachable by links) and kept, true for one vector of each
    component.  Vectors that are null, empty, zero, or hold null or non-finite
    numbers have no links, and only vectors of equal length are compared.
    Equal vectors are looked up as one.  Nearly all links are found; ``exact``
    finds every one, in a time that can grow with the square of the table.
    """
    values = F.col("embedding").cast("array<double>")
    fine = (F.size(values) > 0) & F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    usable = fine & F.exists(values, lambda v: v != 0)
    # Rows with a shared vec_id count as one vector each, but share a component.
    rows = embeddings.select("vec_id", F.when(usable, values).alias("vector"))
    distinct = stash(
        rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors"
    )
    found = [_links(distinct.where(F.size("vector") == n), cosine, exact) for (n,) in distinct.select(F.size("vector")).distinct().collect()]
    lone = distinct.select("id", F.col("id").alias("other"), F.lit(0).cast("long").alias("n"))
    links = lone
    for each in found:
        links = links.unionByName(each)
    links = stash(links, "vector-links")
    counts = links.groupBy("id").agg(F.sum("n").alias("links"))
    joined = components(links.select("id", "other"))
    known = (
        distinct.join(counts, "id").join(joined, distinct.id == F.col("vertex"), "left")
        .select("vector", (F.col("links") + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    )
    return (
        rows.join(known, "vector", "left")
        .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def _links(distinct: DataFrame, cosine: float, exact: bool) -> DataFrame:
    """(id, other, n): connections, and links to count for ``id``, of distinct vectors of one length."""
    total = distinct.count()
    sample = distinct.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toPandas()
    index = fit_index(_unit(_stack(sample.vector)).astype(np.float32), total)
    schema = "id long, home int, near float, reach float, code binary, vector array<double>"
    filed = distinct.select("id", "vector").mapInPandas(_file(index), schema)
    filed = stash(filed.join(distinct.select("id", "copies"), "id"), "filed-vectors")
    least = index.least.copy()
    for home, near in filed.groupBy("home").agg(F.min("near")).collect():
        least[home] = near
    index = replace(index, least=least, exact=exact)
    return (
        _groups(filed, index, cosine).groupBy("group", "block", "turn")
        .applyInPandas(_search(index, cosine), "id long, other long, n long")
    )
