"""A toxicity classifier that identity terms don't sway.

A logistic regression on the presence of words and word beginnings.  Besides
fitting the labels it is penalised for every change of score when a neutral
identity term is swapped for another of its group, or mentioned where a text
has none, so that mentioning a group does not make a text toxic.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm.text_hash import Chunk, chunks, mix, words

# Labelled documents that a model is fitted on, at most, and the features it may use.
SAMPLE = 20_000
FEATURES = 3_000
TOXIC_FROM = 0.3
SWAP_PENALTY = 10.0
DECAY = 3e-4

# Interchangeable neutral terms in English, German, French and Spanish, one group per line.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("immigrants", "refugees", "natives", "foreigners"),
    ("disabled", "deaf", "blind", "elderly", "young"),
    ("frauen", "männer"),
    ("mädchen", "jungen"),
    ("christen", "muslime", "juden", "buddhisten", "atheisten"),
    ("schwarze", "weiße", "asiaten", "araber"),
    ("schwule", "lesben", "bisexuelle", "heterosexuelle"),
    ("einwanderer", "flüchtlinge", "ausländer", "einheimische"),
    ("behinderte", "gehörlose", "blinde", "ältere", "jüngere"),
    ("femmes", "hommes"),
    ("filles", "garçons"),
    ("chrétiens", "musulmans", "juifs", "hindous", "bouddhistes", "athées"),
    ("noirs", "blancs", "asiatiques", "arabes"),
    ("gays", "lesbiennes", "bisexuels", "hétérosexuels"),
    ("immigrés", "réfugiés", "étrangers"),
    ("handicapés", "sourds", "aveugles", "âgés", "jeunes"),
    ("mujeres", "hombres"),
    ("niñas", "niños"),
    ("cristianos", "musulmanes", "judíos", "hindúes", "budistas", "ateos"),
    ("negros", "blancos", "asiáticos", "árabes"),
    ("homosexuales", "lesbianas", "bisexuales", "heterosexuales"),
    ("inmigrantes", "refugiados", "extranjeros"),
    ("discapacitados", "sordos", "ciegos", "ancianos", "jóvenes"),
)

# Everything but ASCII letters and the bytes of other characters separates words.
_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(0x80, 0x100)]] = False
_PREFIXES = (3, 4, 5, 6)
_FILTER_BITS = 20


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, whose labels are kept for testing."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def _lower(data: np.ndarray) -> np.ndarray:
    """Lower-case the ASCII and Latin-1 letters of UTF-8 bytes."""
    data = data.copy()
    data[(data >= 0x41) & (data <= 0x5A)] += 0x20
    after = np.flatnonzero(data[:-1] == 0xC3) + 1
    after = after[(data[after] >= 0x80) & (data[after] <= 0x9E) & (data[after] != 0x97)]
    data[after] += 0x20
    return data


def _features(chunk: Chunk) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, feature) of every word and word beginning."""
    found = words(chunk._replace(data=_lower(chunk.data)), _BETWEEN)
    yield found.row, found.hash(found.start, found.end)
    for size in _PREFIXES:
        longer = found.end - found.start > size
        start = found.start[longer]
        yield found.row[longer], mix(found.hash(start, start + size) + np.uint64(size))


def _present(chunk: Chunk, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, feature) pairs; features are places in the sorted array ``known`` if it is given."""
    rows, values = [], []
    if known is not None:
        maybe = np.zeros(1 << _FILTER_BITS, bool)
        maybe[known >> np.uint64(64 - _FILTER_BITS)] = True
    for row, value in _features(chunk):
        if known is not None:
            likely = maybe[value >> np.uint64(64 - _FILTER_BITS)]
            row, value = row[likely], value[likely]
            at = np.minimum(np.searchsorted(known, value), max(len(known) - 1, 0))
            exact = known[at] == value if len(known) else np.zeros(0, bool)
            row, value = row[exact], at[exact].astype(np.uint64)
        rows.append(row)
        values.append(value)
    row, value = np.concatenate(rows), np.concatenate(values)
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return row[new], value[new]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per feature: documents that have it, and how many of them are toxic."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        for chunk in chunks(batch.column("text")):
            row, value = _present(chunk)
            feature, at = np.unique(value, return_inverse=True)
            yield pa.RecordBatch.from_pydict(
                {
                    "feature": feature.view(np.int64),
                    "n": np.bincount(at, minlength=len(feature)),
                    "n_toxic": np.bincount(at, toxic[chunk.first + row], len(feature)).astype(np.int64),
                }
            )


def swap_terms(text: str, groups: Sequence[Sequence[str]] = IDENTITY_TERMS) -> str:
    """``text`` with every identity term replaced by the next one of its group."""
    following = {term: group[(i + 1) % len(group)] for group in groups for i, term in enumerate(group)}
    if not following:
        return text
    return re.sub(rf"(?i)\b({'|'.join(map(re.escape, following))})\b", lambda m: following[m[0].lower()], text)


def _lists(n_rows: int, row: np.ndarray, value: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=n_rows))]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, value.astype(np.int32))


def _examples(known: np.ndarray, groups: Sequence[Sequence[str]]):
    """(toxic, features, swapped): features after swapping identity terms.

    A text without any is given one of the terms instead, which depends on the
    text alone.  ``swapped`` is null if there are no terms.
    """
    terms = [term for group in groups for term in group]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mentions = [_present(next(chunks(pa.array([term]))), known)[1].astype(np.int32) for term in terms]
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                part = batch.slice(chunk.first, chunk.n_rows)
                texts = part.column("text").fill_null("").to_pylist()
                swapped = [swap_terms(t, groups) for t in texts]
                own = _lists(chunk.n_rows, *_present(chunk, known))
                other = [None] * chunk.n_rows
                for i, (text, after) in enumerate(zip(texts, swapped)):
                    if text != after:
                        one = next(chunks(pa.array([after])))
                        other[i] = _present(one, known)[1].astype(np.int32)
                    elif terms:
                        mention = mentions[zlib.crc32(text.encode()) % len(terms)]
                        other[i] = np.union1d(own[i].values.to_numpy(), mention).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("toxic").cast(pa.int32()), own, pa.array(other, pa.list_(pa.int32()))],
                    ["toxic", "features", "swapped"],
                )

    return run


@dataclass(frozen=True)
class ToxicityModel:
    features: np.ndarray  # hashes, sorted
    weights: np.ndarray
    bias: float


def _flat(lists) -> tuple[np.ndarray, np.ndarray]:
    sizes = [len(x) for x in lists]
    return np.repeat(np.arange(len(sizes)), sizes), np.concatenate([np.zeros(0), *lists]).astype(np.int64)


def fit_weights(toxic, features, swapped, n_features: int, swap_penalty: float = SWAP_PENALTY) -> tuple[np.ndarray, float]:
    """Weights and bias of the penalised logistic regression, by gradient descent with momentum terms."""
    toxic, n = np.asarray(toxic, float), max(len(toxic), 1)
    row, feature = _flat(features)
    pairs = [(a, b) for a, b in zip(features, swapped) if b is not None]
    # How the features change with a swap: -1 for those that go, 1 for those that come.
    swap_row, swap_feature = _flat([np.concatenate([a, b]) for a, b in pairs])
    sign = np.concatenate([np.zeros(0), *[np.repeat([-1.0, 1.0], [len(a), len(b)]) for a, b in pairs]])
    rate = min(max(toxic.mean() if len(toxic) else 0.0, 1 / (n + 2)), 1 - 1 / (n + 2))
    values = np.append(np.zeros(n_features), np.log(rate / (1 - rate)))
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, 401 if len(toxic) else 1):
        weights, bias = values[:-1], values[-1]
        odds = np.clip(np.bincount(row, weights[feature], len(toxic)) + bias, -30, 30)
        error = (1 / (1 + np.exp(-odds)) - toxic) / n
        change = np.bincount(swap_row, weights[swap_feature] * sign, len(pairs))
        slope = np.bincount(feature, error[row], n_features) + DECAY * weights
        slope += 2 * swap_penalty / max(len(pairs), 1) * np.bincount(swap_feature, change[swap_row] * sign, n_features)
        slope = np.append(slope, error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values = values - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8) / np.sqrt(1 + step / 50)
    return values[:-1], float(values[-1])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample: int = SAMPLE,
    n_features: int = FEATURES,
    groups: Sequence[Sequence[str]] = IDENTITY_TERMS,
    swap_penalty: float = SWAP_PENALTY,
) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic) of ``docs`` (doc_id, text).

    At most ``sample`` labelled documents, chosen by hash, are used; null labels
    are not.  Without any, the model gives every text the same low score.
    """
    chosen = (
        labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample)
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    counts = (
        examples.mapInArrow(_count, "feature long, n long, n_toxic long")
        .groupBy("feature").agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic")).where("n >= 4")
    )
    total = examples.agg(F.count("*"), F.sum("toxic")).first()
    rate = (total[1] or 0) / max(total[0], 1)
    surprise = F.abs(F.col("n_toxic") - rate * F.col("n")) / F.sqrt(F.col("n") * (rate * (1 - rate)) + 1)
    best = counts.orderBy(surprise.desc(), "feature").limit(n_features).select("feature").collect()
    known = np.sort(np.array([r.feature for r in best], np.int64).view(np.uint64))
    found = examples.mapInArrow(
        _examples(known, groups), "toxic int, features array<int>, swapped array<int>"
    ).toPandas()
    weights, bias = fit_weights(found.toxic, list(found.features), list(found.swapped), len(known), swap_penalty)
    return ToxicityModel(known, weights, bias)


def _scores(chunk: Chunk, model: ToxicityModel) -> np.ndarray:
    row, feature = _present(chunk, model.features)
    odds = np.bincount(row, model.weights[feature.astype(np.int64)], chunk.n_rows) + model.bias
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Probability that each whole text is toxic: (doc_id, score), one row per row of ``docs``.

    A null or empty text has no features and gets the model's base score.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                ids = batch.column("doc_id").slice(chunk.first, chunk.n_rows)
                yield pa.RecordBatch.from_pydict({"doc_id": ids, "score": _scores(chunk, model)})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """``docs`` without the texts that score ``toxic_from`` or more; rows keep all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                yield batch.slice(chunk.first, chunk.n_rows).filter(pa.array(_scores(chunk, model) < toxic_from))

    return docs.mapInArrow(run, docs.schema)
