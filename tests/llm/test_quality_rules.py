import random
import re
from collections import Counter

from reeltally.llm.quality_rules import drop_low_quality, judge_quality, learn_rules

SCHEMA = "doc_id long, text string, votes string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_counts_match_brute_force(spark):
    rng = random.Random(7)
    texts = [None, "", " \n\t", "é\xa0ü x\x0by", "a b c d e f g h " * 3, "x\nx\n\nx \n", "a " * 40]
    texts += ["".join(rng.choice(["a ", "b ", "c\n", "dé ", "# ", " "]) for _ in range(rng.randint(1, 300))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    for r in judge_quality(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _counts(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)
    assert judge_quality(docs.limit(0)).count() == 0


def test_prose_stays_and_junk_goes(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("aeioustrnl") for _ in range(rng.randint(2, 9)))
    make = [
        lambda w: " ".join(w) + ".", lambda w: " ".join(w) + ", he said.", lambda w: " ".join(w) + "!",
        lambda w: " ".join(x + "$$$" for x in w), lambda w: " ".join(x.upper() + "!!" for x in w), lambda w: " | ".join(w),
    ]
    docs = spark.createDataFrame([(i, make[i % 30 if i % 30 < 6 else 0]([word() for _ in range(60)]), "x") for i in range(900)], SCHEMA)
    kept = drop_low_quality(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in range(900) if i % 30 not in (3, 4, 5)}


def test_a_rule_that_contradicts_the_others_loses_weight():
    patterns = [((1, 1, 1), 800), ((-1, -1, 1), 100), ((-1, -1, -1), 50), ((1, 1, -1), 50)]
    _, weights = learn_rules(patterns)
    assert weights[0] > weights[2] and weights[1] > weights[2]


def test_columns_named_like_the_counts_are_kept(spark):
    text = " ".join(f"word{chr(97 + i)}" for i in range(25))
    docs = spark.createDataFrame([(None, text, "a", 7), (1, None, "b", 8)], "doc_id long, text string, votes string, row int")
    assert [tuple(r) for r in drop_low_quality(docs).collect()] == [(None, text, "a", 7)]
