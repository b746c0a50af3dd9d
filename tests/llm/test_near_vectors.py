import numpy as np
import pytest

from reeltally.llm.near_vectors import near_vectors


def _brute_force(vectors):
    ids = [i for i, v in vectors if v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    x = np.array([v for i, v in vectors if i in set(ids)], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    np.fill_diagonal(near, False)
    label = np.array(ids)
    while True:
        new = np.minimum(label, np.where(near, label, 10**9).min(1))
        if (new == label).all():
            return {i: (int(n), int(c)) for i, n, c in zip(ids, near.sum(1), label)}
        label = new


def test_links_and_components_match_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 24))
    rows = [c + rng.normal(size=24) * s for c in centres for s in (0.02, 0.2, 0.3, 0.35, 0.4, 1.0) for _ in range(5)]
    rows += [rows[0]] * 30 + [rows[0] * 3]
    vectors = [(i + 1, [float(x) for x in v]) for i, v in enumerate(rows)]
    odd = [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [float("inf")] * 24]
    vectors += [(10_000 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame([(i, v, "x") for i, v in vectors], "vec_id long, embedding array<double>, vector string")
    found = {r.vec_id: r for r in near_vectors(table).collect()}
    expected = _brute_force(vectors)
    assert len(found) == len(vectors)
    links = sum(n for n, _ in expected.values())
    assert 0.99 * links <= sum(r.n_links for r in found.values()) <= links
    assert sum(found[i].component_id == c for i, (_, c) in expected.items()) >= 0.99 * len(expected)
    for i, row in found.items():
        assert row.n_links <= expected.get(i, (0, i))[0]
        assert row.kept == (row.component_id == i)


@pytest.mark.parametrize("exact", [False, True])
def test_every_link_of_a_dense_group_is_found(spark, exact):
    rng = np.random.default_rng(7)
    rows = np.concatenate([rng.normal(size=24) + rng.normal(size=(1_500, 24)) * 0.15, rng.normal(size=(300, 24))])
    vectors = [(i, [float(x) for x in v]) for i, v in enumerate(rows)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"), exact=exact).collect()}
    assert found == _brute_force(vectors)


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
