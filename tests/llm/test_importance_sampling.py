"""Scores and ranks against plain Python."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from reeltally.llm.importance_sampling import draw_like_target, radix_ranks

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return [w.encode() for w in WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))]


def expected(docs, target, buckets, longest, share, least):
    def found(text):
        w = words(text)
        return [crc32(b" ".join(w[i : i + n])) % buckets for n in range(1, longest + 1) for i in range(len(w) - n + 1)]

    s, t = Counter(b for _, x in docs for b in found(x)), Counter(b for x in target for b in found(x))
    total = (sum(t.values()) + buckets, sum(s.values()) + buckets)
    gain = [math.floor(1000 * math.log((t[b] + 1) * total[1] / ((s[b] + 1) * total[0]))) for b in range(buckets)]
    rows = {}
    for i, text in docs:
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found(text))
        rows[i] = (len(found(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    able = sorted((i for i, x in docs if len(words(x)) >= least), key=lambda i: (-rows[i][2], i))
    drawn = able[: len(able) * share[0] // share[1]]
    return {i: (*r, drawn.index(i) + 1 if i in drawn else None) for i, r in rows.items()}


def test_scores_and_ranks_equal_plain_python(spark):
    rnd = random.Random(5)
    vocabulary = ["Alpha", "beta-2", "Ça", "東京", "x", "ÉTÉ", "don't", "\x00"]
    docs = [(i * 7 - 900, " ".join(rnd.choices(vocabulary, k=rnd.randrange(12)))) for i in range(300)]
    docs += [(5_000_000_000, None), (5_000_000_001, ""), (5_000_000_002, "alpha " * 200_000)]
    target = ["alpha alpha 東京", None, "beta 2"]
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, place int")
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    got = draw_like_target(frame, goal, share=(2, 5), min_words=3, buckets=50, longest=2).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == expected(docs, target, 50, 2, (2, 5), 3)


def test_repeated_and_unnumbered_rows_have_ranks_of_their_own(spark):
    text = "one two three"
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (None, text)], "doc_id long, text string")
    got = draw_like_target(docs, docs.limit(0), share=(1, 1), min_words=1)
    assert sorted(r["rank"] for r in got.collect()) == [1, 2, 3, 4]
    assert draw_like_target(docs.limit(0), docs).count() == 0


def test_radix_ranks_sort_unsigned_keys_over_many_blocks(spark):
    rows = spark.range(100_000).selectExpr("id * 3 AS place", "id % 7 AS a", "xxhash64(id) AS b")
    got = radix_ranks(rows, ["a", "b"]).toPandas().sort_values("place")
    assert got["place"].tolist() == list(range(100_000))
    keys = list(zip(got["a"], got["b"].astype("uint64")))
    assert keys == sorted(keys)
