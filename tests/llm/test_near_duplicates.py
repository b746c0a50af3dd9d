import random

import numpy as np
import pyarrow as pa

from reeltally.llm.near_duplicates import drop_near_duplicates, near_duplicates, prob_min_hash, shingles

SCHEMA = "doc_id long, text string, component long"


def _sets(texts):
    words = [(t or "").split() for t in texts]
    return [{tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set() for w in words]


def _classes(texts):
    sets, label = _sets(texts), list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= 0.8 * len(a | b):
                old, new = sorted((label[i], label[j]), reverse=True)
                label = [new if x == old else x for x in label]
    return label


def test_classes_match_brute_force(spark):
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    texts = [None, "", "  \n", "one two", "one  two", "one two three"]
    for _ in range(25):
        text = [word() for _ in range(rng.choice([8, 60, 300]))]
        for edits in (0, 0, 1, 3, 8):
            copy = text.copy()
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r.class_id for r in near_duplicates(docs).collect()}
    assert [found[i] for i in range(len(texts))] == _classes(texts)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(found.values()))


def test_copies_that_repeat_a_passage_are_linked(spark):
    texts = []
    for i in range(12):
        text = [f"w{i}x{k}" for k in range(200)]
        texts += [" ".join(text), " ".join([*text[:50], "changed", *text[51:], *text[-40:] * 19])]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r.class_id for r in near_duplicates(docs).collect()}
    assert [found[i] for i in range(len(texts))] == _classes(texts) == [i - i % 2 for i in range(len(texts))]


def test_signatures_estimate_probability_jaccard():
    texts = [" ".join(f"w{i}" for i in range(a, a + 200)) for a in range(0, 100, 5)]
    _, n, row, value, _ = next(shingles(pa.array(texts)))
    weight = 1 + value % np.uint64(3)
    signature = prob_min_hash(n, row, value, weight)
    mass = [dict(zip(value[row == i].tolist(), weight[row == i].tolist())) for i in range(n)]
    for other in range(1, n):
        a, b = mass[0], mass[other]
        exact = sum(
            1 / sum(max(a.get(j, 0) / a[i], b.get(j, 0) / b[i]) for j in a.keys() | b.keys()) for i in a.keys() & b.keys()
        )
        assert abs((signature[0] == signature[other]).mean() - exact) < 0.2


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(3, "a b c d e f", 0)] * 3 + [(2, "a b c d e f", 0)], SCHEMA)
    assert {r.class_id for r in near_duplicates(docs).collect()} == {2}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_class_stays(spark):
    text, other = "a b c d e f", "g h i j k l"
    rows = [(None, text, 1), (None, "x", 2), (5, text, 3), (4, text, 4), (4, text, 4), (7, "y", 5), (7, "y", 5)]
    rows += [(None, other, 6), (None, other, 6), (None, None, 7), (None, "", 8), (7, "z", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    assert sorted(r.kept for r in drop_near_duplicates(docs).collect()) == [2, 4, 5, 6, 7, 8, 9]
