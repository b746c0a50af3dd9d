import zlib
from collections import Counter, defaultdict

from reeltally.llm.sharding import shard_documents

SCHEMA = "doc_id long, text string, shard string"


def _check(rows, n_shards):
    counts = Counter(r.shard for r in rows)
    sizes = [counts[s] for s in range(n_shards)]
    assert max(sizes) - min(sizes) <= 1
    for s in range(n_shards):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(counts[s]))


def test_equal_texts_share_shards_of_equal_size(spark):
    texts = ["hot"] * 700 + [f"pair {i // 2}" for i in range(600)] + [f"ten {i // 10}" for i in range(200)]
    texts += [f"lone {i}" for i in range(600)]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)
    rows = shard_documents(docs, 8).collect()
    _check(rows, 8)
    where = defaultdict(Counter)
    for r in rows:
        text = texts[r.doc_id]
        assert r.size == len(text) + 8 and r.text_crc32 == zlib.crc32(text.encode())
        where[text][r.shard] += 1
    split = [t for t, shards in where.items() if t != "hot" and len(shards) > 1]
    assert len(split) <= 20
    # A third of all rows can't share a shard, but most of them meet in as few as can hold them.
    assert sum(n for _, n in where["hot"].most_common(4)) >= 600


def test_few_rows_nulls_and_repeats(spark):
    docs = spark.createDataFrame([(1, None, "x"), (1, None, "x"), (None, "", "x"), (2, "é", "x")], SCHEMA)
    rows = shard_documents(docs, 3).collect()
    _check(rows, 3)
    assert sorted(r.size for r in rows) == [8, 8, 8, 10]
    assert shard_documents(docs.limit(0), 3).count() == 0
