import random

from reeltally.llm.source_mix import mix_shares, mix_sources

SCHEMA = "doc_id long, text string, source string, size int"


def _targets(sizes, weights=(5, 2, 1), most=3):
    """Shares by weight; what a source can't fill is shared out again until none is above its limit."""
    names = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_ = {}, set(names)
    while open_:
        left = sum(sizes.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > most * sizes[s]}
        if not full:
            return target | share
        target |= {s: most * sizes[s] for s in full}
        open_ -= full
    return target


def test_sources_meet_their_targets(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randint(0, 30), "b" if i % 3 else rng.choice(["a", "c", "d", None]), i) for i in range(3000)]
    found = mix_shares(spark.createDataFrame(rows, SCHEMA)).toPandas()
    found["source"] = found.source.where(found.source.notna(), "null")
    sizes = found.groupby("source")["size"].sum().to_dict()
    expected = _targets({None if s == "null" else s: n for s, n in sizes.items()})
    for source, part in found.groupby("source"):
        target = expected[None if source == "null" else source]
        assert abs(part.target.iloc[0] - target) < 1e-6 and abs(part.taken.sum() - target) <= 30
    assert (found.taken <= 3 * found["size"]).all() and len(found) == 3000


def test_reruns_agree_and_rows_repeat(spark):
    docs = spark.createDataFrame([(i, "one two three", "ab"[i % 10 == 0], i) for i in range(200)], SCHEMA)
    shares = mix_shares(docs).orderBy("doc_id").collect()
    assert shares == mix_shares(docs.repartition(7)).orderBy("doc_id").collect()
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    copies = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert copies == {r.doc_id: r.copies for r in shares if r.copies}


def test_nulls_repeats_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None, None, 0), (1, None, None, 0), (None, "a b", "x", 0), (2, "", "x", 0)], SCHEMA)
    assert sum(r.taken for r in mix_shares(docs).collect()) == 2
    assert mix_shares(docs.limit(0)).count() == 0 and mix_sources(docs.limit(0)).count() == 0
