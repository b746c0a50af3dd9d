"""Neighbours against a comparison with every row."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reeltally.llm.posting_lists import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score int"


def brute_force(ids, x, query, k):
    distance = np.sqrt(((x - x[ids == query][0]) ** 2).sum(1))
    order = [i for i in np.lexsort((ids, distance)) if ids[i] != query][:k]
    return [(int(ids[i]), float(distance[i])) for i in order]


@pytest.mark.parametrize("dense", [0, 900])
def test_nine_of_ten_true_neighbours_are_found(spark, dense):
    """Also where a third of all rows stand close together."""
    rnd = np.random.default_rng(1)
    x = rnd.normal(size=(3_000, 12)).astype(np.float32)
    x[:dense] = x[0] + rnd.normal(scale=0.01, size=(dense, 12))
    rows = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], SCHEMA)
    got = nearest_vectors(rows, F.col("vec_id") % 50 == 0).collect()
    found, ids, exact = {}, np.arange(len(x)), x.astype(np.float64)
    for r in sorted(got):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert len(found) == 60 and all(len(v) == 10 for v in found.values())
    hits = 0
    for query, near in found.items():
        true = brute_force(ids, exact, query, 10)
        hits += len({i for i, _ in near} & {i for i, _ in true})
        scores = np.sqrt(((exact[[i for i, _ in near]] - exact[query]) ** 2).sum(1))
        assert np.allclose([s for _, s in near], scores, rtol=0, atol=1e-12)
    assert hits >= 0.9 * 600


def test_equal_vectors_unusable_vectors_and_few_rows(spark):
    rows = [(i, [1.0, 0.0], 0) for i in range(40)] + [(40, [0.0, 1.0, 0.0], 0)]
    rows += [(50, None, 0), (60, [], 0), (70, [0.0, 0.0], 0), (80, [1.0, None], 0), (90, [float("nan"), 1.0], 0), (None, [1.0, 0.0], 0)]
    got = nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    near = {}
    for r in sorted(got):
        near.setdefault(r["query_id"], []).append(r["vec_id"])
    first = list(range(11))
    assert near == {q: [i for i in first if i != q][:10] for q in (0, 10, 20, 30)}
    assert nearest_vectors(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
