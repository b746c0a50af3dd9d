"""Allowing or blocking page addresses by rules and by a character language model.

Host and path rules decide first.  Every other address is judged by two
variable-order Markov models over characters, one learned from the addresses
that rules allow and one from those that rules block.  The parts of an address
that rules look at are left out of both, so the models learn what such
addresses have in common, not the rules.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from reeltally.llm.stash import stash

ALLOW, BLOCK = "allow", "block"
RULES = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}

# A character is predicted from up to ORDER - 1 characters before it.
ORDER = 5
# Stands before the first character of every text.
START = "\0"
# Log-likelihood ratios are summed as whole parts of this size, so that any order gives the same sum.
UNIT = 1e-9

SCORE_BINS = 400
SCORE_RANGE = 4.0


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that holds for the address, else null.

    A rule ``host/path`` holds for its host and all subdomains where the path
    starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        rule_host, _, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith("/" + rule_path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def unruled_part(url: Column, rules: Mapping[str, str]) -> Column:
    """The address without its scheme and what rules look at; empty for null.

    The host loses its last label and those before it that rule hosts consist
    of, the path a start that a rule names.  Query and fragment stay.
    """
    labels = sorted({label for rule in rules for label in rule.partition("/")[0].split(".")})
    starts = sorted({path for rule in rules if (path := rule.partition("/")[2])}, key=lambda p: (-len(p), p))
    either = lambda words: "|".join(map(re.escape, words)) or "(?!)"
    host = F.regexp_replace(url_host(url), rf"(?:^|\.)(?:(?:{either(labels)})\.)*[^.]*$", "")
    after = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1)
    rest = F.concat(host, F.regexp_replace(after, f"^/(?:{either(starts)})", "/"))
    return F.coalesce(F.when(url.contains("://"), rest).otherwise(url), F.lit(""))


@F.pandas_udf(ArrayType(StringType()))
def _grams(texts: pd.Series) -> pd.Series:
    """For every character of a text, the ORDER characters that end in it."""
    padded = (START * (ORDER - 1) + text for text in texts)  # pandas itself would lose the zeros
    return pd.Series([[t[i : i + ORDER] for i in range(len(t) - ORDER + 1)] for t in padded], dtype=object)


def learn_ratio(texts: DataFrame) -> DataFrame:
    """ln P(allowed) - ln P(blocked) of the last character of every gram: (gram, ratio), in UNITs.

    ``texts`` has text, allowed and blocked, the numbers of addresses of both
    kinds with that text.  The result has one row per gram of any text, with or
    without a verdict, and grows with them.  Each context trusts its own counts
    in proportion to how often it was seen against how many different
    characters followed it, and the next shorter context for the rest.
    """
    sides = ("allowed", "blocked")
    sums = [F.sum(side).alias(side) for side in sides]
    longest = texts.select(F.explode(_grams("text")).alias("gram"), *sides).groupBy("gram").agg(*sums)
    ends = F.explode(F.transform(F.sequence(F.lit(1), F.lit(ORDER)), lambda n: F.substring("gram", -n, n)))
    counts = stash(
        longest.select(ends.alias("gram"), *sides).groupBy("gram").agg(*sums).withColumn("length", F.length("gram")), "url-grams"
    )
    # Nothing known, any character that occurs is as likely as another.
    p = counts.where("length = 1").agg(*[F.try_divide(F.lit(1), F.count("*")).alias(f"p_{side}") for side in sides]).withColumn("ending", F.lit(""))
    for length in range(1, ORDER + 1):
        context = Window.partitionBy(F.substring("gram", 1, length - 1))
        found = counts.where(F.col("length") == length).withColumn("ending", F.substring("gram", -length + 1, length - 1) if length > 1 else F.lit(""))
        for side in sides:
            found = found.withColumn(f"n_{side}", F.sum(side).over(context)).withColumn(
                f"kinds_{side}", F.greatest(F.count_if(F.col(side) > 0).over(context), F.lit(1))
            )
        smoothed = [
            ((F.col(side) + F.col(f"kinds_{side}") * F.col(f"p_{side}")) / (F.col(f"n_{side}") + F.col(f"kinds_{side}"))).alias(f"p_{side}")
            for side in sides
        ]
        p = found.join(p.hint("merge"), "ending").select(F.col("gram").alias("ending"), *smoothed)
    return p.select(
        F.col("ending").alias("gram"), F.round((F.ln("p_allowed") - F.ln("p_blocked")) / UNIT).cast("long").alias("ratio")
    )


def mean_ratio(texts: DataFrame, ratio: DataFrame) -> DataFrame:
    """Log-likelihood ratio per character of every (id, text) that is not empty: (id, score).

    Grams take many times the room of the stored texts that the planner judges
    them by, so the joins are told to shuffle: neither side fits one machine.
    """
    return (
        texts.select("id", F.explode(_grams("text")).alias("gram")).join(ratio.hint("merge"), "gram")
        .groupBy("id").agg((F.sum("ratio") / F.count("*") * UNIT).alias("score"))
    )


def _threshold(scored: DataFrame) -> float:
    """The score that best separates the addresses that rules decide, both sides weighing the same."""
    width = 2 * SCORE_RANGE / SCORE_BINS
    part = F.least(F.greatest(F.floor((F.col("score") + SCORE_RANGE) / width), F.lit(0)), F.lit(SCORE_BINS - 1))
    found = scored.groupBy(part.alias("part")).agg(F.sum("allowed").alias(ALLOW), F.sum("blocked").alias(BLOCK)).toPandas()
    sides = {}
    for verdict in (ALLOW, BLOCK):
        n = np.bincount(found.part.to_numpy(np.int64), found[verdict].to_numpy(float), SCORE_BINS)
        sides[verdict] = np.concatenate([[0], np.cumsum(n)]) / n.sum()
    right = sides[BLOCK] - sides[ALLOW]
    best = np.flatnonzero(right >= right.max() - 1e-12)
    return float(best[len(best) // 2] * width - SCORE_RANGE) if right.max() > 0 else 0.0


def judge_urls(pages: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """Verdict on the ``url`` of every row of ``pages``, which also needs page_id.

    Returns page_id, host, path, rule, verdict and score.  A null url, or one
    without ``://``, has an empty host and path and is judged like any other;
    where rules leave nothing of an address to judge, its score is 0.  Without
    addresses of both verdicts among the rules' there is nothing to learn from,
    and every address that no rule holds for is allowed.
    """
    verdict = F.lit(None).cast("string")
    for rule, said in rules.items():
        verdict = F.when(F.col("rule") == rule, F.lit(said)).otherwise(verdict)
    parsed = (
        pages.select(
            "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
            unruled_part(F.col("url"), rules).alias("text"),
        )
        .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
        .withColumn("verdict", verdict)
    )
    texts = stash(
        parsed.groupBy("text").agg(
            F.count_if(F.col("verdict") == ALLOW).alias("allowed"), F.count_if(F.col("verdict") == BLOCK).alias("blocked")
        ).withColumn("id", F.monotonically_increasing_id()),
        "url-texts",
    )
    scored = stash(
        texts.join(mean_ratio(texts, learn_ratio(texts)).hint("merge"), "id", "left").select(
            "text", "allowed", "blocked", F.coalesce("score", F.lit(0.0)).alias("score")
        ),
        "url-scores",
    )
    both = scored.agg(F.sum("allowed") > 0, F.sum("blocked") > 0).first()
    judged = F.lit(ALLOW)
    if all(both):
        judged = F.when(F.col("score") >= _threshold(scored), judged).otherwise(F.lit(BLOCK))
    return parsed.join(scored.select("text", "score").hint("merge"), "text").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", judged).alias("verdict"), "score"
    )
