import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reeltally.llm.url_filter import ORDER, RULES, judge_urls, mean_ratio, unruled_part

SCHEMA = "page_id long, url string, verdict string"


def test_rules_hold_for_hosts_and_their_subdomains(spark):
    urls = {
        "HTTP://A.Example.NET/en/x?y": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "http://x.example.com/de/1#a": ("x.example.com", "/de/1", "example.com/de/", "block"),
        "http://notexample.com/de/1": ("notexample.com", "/de/1", None, None),
        "https://b.org/fr/": ("b.org", "/fr/", "org/fr/", "allow"),
        "b.org/fr/": ("", "", None, None),
        None: ("", "", None, None),
        "x://h?u=a://b": ("h", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], SCHEMA)
    for row, expected in zip(judge_urls(pages).orderBy("page_id").collect(), urls.values()):
        assert (row.host, row.path, row.rule) == expected[:3]
        assert row.verdict == expected[3] or expected[3] is None and row.verdict in ("allow", "block")
    assert judge_urls(pages.limit(0)).count() == 0


def test_unruled_addresses_follow_what_they_resemble(spark):
    rng = random.Random(6)
    good, bad = ["garden", "history", "science", "museum"], ["casino", "jackpot", "xbets", "win77"]
    rows = []
    for i in range(800):
        words = rng.choices(good if i % 2 else bad, k=2)
        ending = ("org/fr/" if i % 2 else "net/") if i < 600 else "info/"
        rows.append((i, f"http://{'-'.join(words)}.{ending}", "x"))
    found = judge_urls(spark.createDataFrame(rows, SCHEMA)).where("rule is null").collect()
    assert len(found) == 200
    assert sum((r.verdict == "allow") == bool(r.page_id % 2) for r in found) >= 190


def test_parts_that_rules_look_at_are_left_out(spark):
    urls = {
        "http://m.cheap.example.com/de/1?q=2#top": "m.cheap/1?q=2#top",
        "https://m.cheap.Example.ORG/fr/1?q=2#top": "m.cheap/1?q=2#top",
        "https://m.cheap.info/it/1": "m.cheap/it/1",
        "http://example.net/en/": "/", "http://net": "", "no address": "no address", "": "", None: "",
    }
    rows = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "i long, url string")
    found = rows.orderBy("i").select(unruled_part(F.col("url"), RULES).alias("text")).collect()
    assert [r.text for r in found] == list(urls.values())


def plain_scores(texts):
    """Mean log ratio per character of every text, from (text, verdict) pairs, one context at a time."""
    padded = ["\0" * (ORDER - 1) + text for text, _ in texts]
    symbols = {c for text, _ in texts for c in text}
    counts = {"allow": Counter(), "block": Counter()}
    for line, (_, verdict) in zip(padded, texts):
        for end in range(ORDER, len(line) + 1):
            for n in range(1, ORDER + 1):
                if verdict:
                    counts[verdict][line[end - n : end]] += 1

    def p(side, gram):
        if not gram:
            return 1 / len(symbols)
        after = [counts[side][gram[:-1] + c] for c in symbols]
        kinds = max(sum(n > 0 for n in after), 1)
        return (counts[side][gram] + kinds * p(side, gram[1:])) / (sum(after) + kinds)

    for line in padded:
        grams = [line[i : i + ORDER] for i in range(len(line) - ORDER + 1)]
        yield sum(math.log(p("allow", g) / p("block", g)) for g in grams) / max(len(grams), 1)


def test_scores_equal_those_of_a_plain_model(spark):
    rng = random.Random(8)
    endings = {"example.net/en/": "allow", "org/fr/": "allow", "net/": "block", "example.com/de/": "block", "info/": None}
    rows, texts = [], []
    for i in range(150):
        name, ending = "".join(rng.choices("aeé文𝒳.-12", k=rng.randrange(1, 9))).strip("."), rng.choice(list(endings))
        rows.append((i, f"http://{name or 'x'}.{ending}{i % 7}?p={i % 3}", "x"))
        texts.append((f"{name or 'x'}/{i % 7}?p={i % 3}", endings[ending]))
    found = judge_urls(spark.createDataFrame(rows, SCHEMA)).orderBy("page_id").collect()
    assert [r.score for r in found] == pytest.approx(list(plain_scores(texts)), abs=1e-6)


def test_long_addresses_are_judged_whole(spark):
    rows = [(0, "http://a.net/" + "x/" * 200_000, "x"), (1, "http://a.org/fr/good", "x"), (2, "data:" + "ab" * 200_000, "x")]
    assert judge_urls(spark.createDataFrame(rows, SCHEMA)).count() == 3


def test_grams_are_never_sent_to_every_machine(spark, scratch):
    spark.range(2000).selectExpr("id", "concat('page/', id) text").write.parquet(f"{scratch}/texts")
    spark.range(50).selectExpr("cast(id as string) gram", "id ratio").write.parquet(f"{scratch}/ratio")
    texts, ratio = spark.read.parquet(f"{scratch}/texts"), spark.read.parquet(f"{scratch}/ratio")
    plan = mean_ratio(texts, ratio)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
