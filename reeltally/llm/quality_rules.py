"""Document quality from rules that vote or abstain.

No single rule rejects a document.  Expectation-maximisation over the pattern
of votes estimates how often each rule is right, without labels, and a document
is kept when its posterior probability of being good is high enough.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm.stash import stash

SPACE = r"[\x20\x09-\x0D]"
NOT_SYMBOL = r"[^#*$%&|<>]+"
NOT_CAPITAL = r"[^A-ZÀ-ÖØ-ÞΑ-ΩА-Я]+"
NOT_MARK = r"[^!#$%&*+/<=>@\\^_`{|}~]+"
WINDOW = 8

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
KEEP_FROM = 0.5


def _steps(df: DataFrame, *steps: dict[str, Column]) -> DataFrame:
    """Add columns step by step, so that each array is built once and read many times."""
    for step in steps:
        df = df.withColumns(step)
    return df


def _joined(hashes: str, step: int) -> Column:
    """Hashes of runs twice as long: each element with the one ``step`` places on."""
    following = F.slice(hashes, step + 1, F.greatest(F.size(hashes) - step, F.lit(0)))
    runs = F.slice(hashes, 1, F.greatest(F.size(hashes) - step, F.lit(0)))
    return F.zip_with(runs, following, lambda a, b: F.xxhash64(a, b))


def measure(docs: DataFrame, *carried: str) -> DataFrame:
    """Counts over every whole text, one row per row of ``docs`` (doc_id, text).

    n_words, word_chars, n_symbols, n_dup_lines (lines with a word that equal an
    earlier line), n_repeat_words (words inside an 8-word window that occurs
    twice or more), and shares that only the rules use.  A null text is empty.  Columns named in ``carried`` are
    passed on as they are.
    """
    at = F.get
    measured = _steps(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *carried),
        {"pieces": F.split("text", SPACE), "lines": F.split("text", "\n")},
        {
            "words": F.array_remove("pieces", ""),
            "lines": F.filter("lines", lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
            "word_chars": F.length("text") - F.size("pieces") + 1,
            "n_symbols": F.length(F.regexp_replace("text", NOT_SYMBOL, "")),
            "n_capitals": F.length(F.regexp_replace("text", NOT_CAPITAL, "")),
            "n_marks": F.length(F.regexp_replace("text", NOT_MARK, "")),
        },
        {
            "n_words": F.size("words"),
            "hashes": F.transform("words", lambda w: F.xxhash64(w)),
            "n_lines": F.size("lines"),
            "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        },
    ).drop("text", "pieces", "words", "lines")
    measured = _steps(
        measured,
        {"pairs": _joined("hashes", 1)},
        {"fours": _joined("pairs", 2)},
        {
            "windows": _joined("fours", 4),
            "n_kinds": F.size(F.array_distinct("hashes")),
        },
        {"repeated": F.size(F.array_distinct("windows")) < F.size("windows")},
        # Equal windows are neighbours once sorted.
        {"sorted": F.when(F.col("repeated"), F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))},
        {
            "found": F.transform(
                "sorted",
                lambda s, i: F.when(
                    (s["h"] == at("sorted", i - 1)["h"]) | (s["h"] == at("sorted", i + 1)["h"]), s["i"]
                ),
            )
        },
        {"found": F.sort_array(F.filter("found", lambda i: i.isNotNull()))},
        # A window covers its words up to the start of the next repeated window.
        {"covered": F.transform("found", lambda p, i: F.least(F.lit(WINDOW), F.coalesce(at("found", i + 1) - p, F.lit(WINDOW))))},
        {"n_repeat_words": F.coalesce(F.aggregate("covered", F.lit(0), lambda a, b: a + b), F.lit(0))},
    )
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_lines", "n_kinds"]
    return measured.select("doc_id", *carried, *[F.col(c).cast("long").alias(c) for c in counts])


def votes() -> dict[str, Column]:
    """Each rule's vote: 1 for good, -1 for bad, 0 to abstain."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))

    def vote(bad: Column, good: Column | None = None) -> Column:
        return (F.when(bad, -1) if good is None else F.when(bad, -1).when(good, 1)).otherwise(0)

    symbols, marks = F.col("n_symbols") / words, F.col("n_marks") / words
    capitals, repeats = F.col("n_capitals") / chars, F.col("n_repeat_words") / words
    lines = F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))
    return {
        "symbols": vote(symbols > 0.2),
        "marks": vote(marks > 0.3, marks < 0.1),
        "capitals": vote(capitals > 0.4),
        "repeats": vote(repeats > 0.2),
        "lines": vote(lines > 0.3),
        "variety": vote(F.col("n_kinds") / F.sqrt(words) < 1.5),
    }


def learn_rules(patterns: Sequence[tuple[Sequence[int], int]], rounds: int = 100) -> tuple[float, list[float]]:
    """Log-odds of the prior and weight of each rule's vote, from (votes, count) patterns.

    A rule's weight is the log-odds that its vote, when it casts one, is right.
    Rules start out right four times in five; that belief counts as much as one
    document in a hundred and keeps a rule that seldom votes from extremes.
    """
    total = sum(n for _, n in patterns)
    n_rules = len(patterns[0][0]) if patterns else 0
    prior, right = 0.8, [0.8] * n_rules
    strength = max(1.0, total / 100)
    for _ in range(rounds if total else 0):
        good, agreed, cast = 0.0, [0.8 * strength] * n_rules, [strength] * n_rules
        weights = [math.log(a / (1 - a)) for a in right]
        for pattern, n in patterns:
            odds = math.log(prior / (1 - prior)) + sum(v * w for v, w in zip(pattern, weights))
            p = 1 / (1 + math.exp(-odds))
            good += n * p
            for i, v in enumerate(pattern):
                if v:
                    cast[i] += n
                    agreed[i] += n * (p if v > 0 else 1 - p)
        prior = min(max(good / total, 0.05), 0.95)
        right = [min(max(a / c, 0.55), 0.99) for a, c in zip(agreed, cast)]
    return math.log(prior / (1 - prior)), [math.log(a / (1 - a)) for a in right]


def _judged(docs: DataFrame, keep_from: float, *carried: str) -> DataFrame:
    """Counts, votes and verdict of every row, with the columns named in ``carried``."""
    voted = stash(measure(docs, *carried).withColumn("votes", F.array(*votes().values())), "quality-votes")
    patterns = [(row["votes"], row["count"]) for row in voted.groupBy("votes").count().collect()]
    prior, weights = learn_rules(patterns)
    odds = F.lit(prior)
    for i, weight in enumerate(weights):
        odds = odds + F.get("votes", F.lit(i)) * F.lit(weight)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (
        voted.withColumn("base_failed", failed)
        .withColumn("p_good", 1 / (1 + F.exp(-odds)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= keep_from))
    )


def judge_quality(docs: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """Counts, posterior quality and verdict for every row of ``docs`` (doc_id, text).

    ``base_failed`` marks texts under 20 words or with over 30% of their words
    in repeated windows; they are never kept, so null and empty texts are not.
    ``kept`` otherwise means that ``p_good`` is at least ``keep_from``.  The
    vote patterns number 3 to the power of the rules at most, whatever the
    input, and are counted over all documents.
    """
    return _judged(docs, keep_from).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "p_good", "votes",
    )


def drop_low_quality(docs: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """``docs`` without the rows that the rules reject; the others keep all their columns.

    The rows are written once next to their votes, so no text is shuffled.
    """
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return _judged(rows, keep_from, "row").where("kept").select("row.*")
