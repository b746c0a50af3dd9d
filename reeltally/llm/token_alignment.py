"""Aligning the tokens that two tokenizers make of the same text.

Every token points to the token of the other tokenizer that overlaps it and
reaches furthest right.  Following two pointers at once, again and again, leads
each token to the last one of its group: the smallest run of text that both
tokenizers cover with whole tokens.  All texts of a chunk are followed together
on flat arrays.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm.piece_tokens import MARK, PieceModel
from reeltally.llm.stash import arrow_batches, stash

# How a byte-level vocabulary cuts texts before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pairs whose counts every task holds, the most frequent ones; the counts of all others are joined.
PAIRS_HELD = 500_000
# Characters, and tokens of A, that a task works on at once; a longer text is one such piece.
_CHUNK_CHARS, _CHUNK_TOKENS = 1_000_000, 250_000
_BATCH_ROWS = 1_000


def _byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves, the others from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


@dataclass(frozen=True)
class TokenizerPair:
    """A byte-level BPE vocabulary (A) and a SentencePiece model (B), held as plain data.

    Executors need no copy of the files.
    """

    ranks: dict[bytes, int]
    model: bytes
    pieces: tuple[bytes, ...]

    @classmethod
    def load(cls, byte_level: str, piece_model: str) -> TokenizerPair:
        """Read A from a ``tokenizers`` JSON file and B from a ``sentencepiece`` model file."""
        from sentencepiece import SentencePieceProcessor

        with open(byte_level, encoding="utf-8") as file:
            spec = json.load(file)
        special = {token["content"] for token in spec["added_tokens"]}
        vocabulary = spec["model"]["vocab"]
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
        if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel" or merged != sorted(merged):
            raise ValueError(f"{byte_level}: only byte-level vocabularies with ids in order of their merges are supported")
        byte = _byte_of_char()
        ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        pieces = PieceModel.load(piece_model).piece_bytes
        return cls(ranks, SentencePieceProcessor(model_file=piece_model).serialized_model_proto(), tuple(pieces))

    @cached_property
    def a(self):
        import tiktoken

        return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def b(self):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def lengths(self) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of every id of A and of B."""
        a = np.zeros(max(self.ranks.values()) + 1, np.int64)
        a[list(self.ranks.values())] = [len(token) for token in self.ranks]
        return a, np.array([len(piece) for piece in self.pieces], np.int64)

    def __getstate__(self):
        return {"ranks": self.ranks, "model": self.model, "pieces": self.pieces}

    def __setstate__(self, state):
        self.__dict__.update(state)

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of A and of B, or none if either can't give the text back byte by byte.

        Both vocabularies keep every byte, but B takes the mark that stands for
        a space in its pieces for a space.
        """
        if not text or MARK in text:
            return [], []
        return self.a.encode_ordinary(" " + text), self.b.encode(text)


def _runs(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Rows in a row with up to ``limit`` units together, or one row with more."""
    ends = np.concatenate([[0], np.cumsum(sizes)])
    first = 0
    while first < len(sizes):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
        yield slice(first, last)
        first = last


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


class Alignment:
    """Groups and links between the tokens of some texts.

    ``a`` and ``b`` are the ids of all texts behind one another, ``a_rows`` and
    ``b_rows`` where each text starts and the last one ends.
    """

    def __init__(self, a: np.ndarray, a_rows: np.ndarray, b: np.ndarray, b_rows: np.ndarray, lengths):
        self.a, self.b, self.a_rows, self.b_rows = a, b, a_rows, b_rows
        self.a_end, self.b_end = np.cumsum(lengths[0][a]), np.cumsum(lengths[1][b])
        # The token of the other side that holds a token's last byte reaches furthest right.
        self.to_b = np.searchsorted(self.b_end, self.a_end)
        self.to_a = np.searchsorted(self.a_end, self.b_end)
        self.closed = self.b_end[self.to_b] == self.a_end if len(b) else np.zeros(0, bool)

    def groups(self) -> tuple[np.ndarray, np.ndarray]:
        """For each token of A and of B, the token of A that ends its group."""
        own = np.arange(len(self.a))
        follow = np.concatenate([np.where(self.closed, own, len(own) + self.to_b), self.to_a])
        while True:
            further = follow[follow]
            if np.array_equal(further, follow):
                return follow[: len(own)], follow[len(own) :]
            follow = further

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions in A and in B of all overlapping tokens, and where each text's links start."""
        first = np.zeros(len(self.a), np.int64)
        first[1:] = (self.to_b + self.closed)[:-1]
        size = self.to_b - first + 1
        start = _offsets(size)
        left = np.repeat(np.arange(len(self.a)), size)
        return left, np.arange(start[-1]) - start[left] + first[left], start[self.a_rows]

    def written(self) -> list[str]:
        """The groups of each text: ``a1,a2|b1;a3|b2,b3`` with ids as decimal numbers."""
        a_last, b_last = self.groups()
        number = np.cumsum(self.closed) - 1
        a_group, b_group = number[a_last], number[b_last]
        a_ahead, b_ahead = (_offsets(np.bincount(g, minlength=self.closed.sum())) for g in (a_group, b_group))
        code = np.zeros(len(self.a) + len(self.b), np.int64)
        code[np.arange(len(self.a)) + b_ahead[a_group]] = self.a * 3 + self.closed
        ends = np.append(b_group[1:] != b_group[:-1], True)[: len(self.b)]
        code[np.arange(len(self.b)) + a_ahead[b_group + 1]] = self.b * 3 + 2 * ends
        rows = (self.a_rows + self.b_rows).tolist()
        text, codes = _written_ids(int(code.max(initial=0)) // 3 + 1), code.tolist()
        return ["".join(map(text.__getitem__, codes[i:j]))[:-1] for i, j in zip(rows, rows[1:])]


_texts: list[str] = []


def _written_ids(n: int) -> list[str]:
    """Every id below ``n`` followed by each of the three separators."""
    for i in range(len(_texts) // 3, n):
        _texts.extend((f"{i},", f"{i}|", f"{i};"))
    return _texts


def encode_pairs(docs: DataFrame, pair: TokenizerPair) -> DataFrame:
    """(doc_id, a, b): the ids that both tokenizers give each text, none for a null text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").fill_null("")
            for rows in _runs(pc.binary_length(texts).to_numpy(), _CHUNK_CHARS):
                a, b = zip(*map(pair.encode, texts[rows].to_pylist()))
                ids = pa.list_(pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[rows], pa.array(a, ids), pa.array(b, ids)], ["doc_id", "a", "b"]
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, a array<int>, b array<int>")


def _alignments(batch: pa.RecordBatch, pair: TokenizerPair) -> Iterator[tuple[slice, Alignment]]:
    a, b = batch.column("a"), batch.column("b")
    for rows in _runs(a.value_lengths().to_numpy(), _CHUNK_TOKENS):
        flat = [x[rows].flatten().to_numpy().astype(np.int64) for x in (a, b)]
        ends = [_offsets(x[rows].value_lengths().to_numpy()) for x in (a, b)]
        yield rows, Alignment(flat[0], ends[0], flat[1], ends[1], pair.lengths)


def count_links(tokens: DataFrame, pair: TokenizerPair) -> DataFrame:
    """(link, b, n, best): how often two ids overlap in all texts.

    ``link`` is the id of A times the size of B's vocabulary, plus the id of B;
    ``best`` holds for the most frequent partners of an id of B.
    """
    width = len(pair.pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, aligned in _alignments(batch, pair):
                left, right, _ = aligned.links()
                link, n = np.unique(aligned.a[left] * width + aligned.b[right], return_counts=True)
                yield pa.RecordBatch.from_pydict({"link": link, "n": n.astype(np.int64)})

    counts = tokens.select("a", "b").mapInArrow(run, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))
    counts = stash(counts.withColumn("b", F.col("link") % width), "link-counts")
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return stash(counts.join(most, "b").select("link", "b", "n", (F.col("n") == F.col("most")).alias("best")), "best-links")


def align_documents(
    docs: DataFrame, pair: TokenizerPair, keep: Callable[[Column], Column] = lambda groups: groups, held: int = PAIRS_HELD
) -> DataFrame:
    """How the tokens of two tokenizers line up in every text of ``docs`` (doc_id, text).

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links (overlapping
    pairs of tokens), n_best (links to the partner that an id of B has most often
    in all texts), count_sum (how often the linked ids overlap in all texts,
    summed over the links) and groups, written as ``a1,a2|b1;a3|b2,b3``.
    ``keep`` is applied to the groups before they are stored, for example a
    digest.  Null and empty texts, and texts that a tokenizer can't give back
    byte by byte, have no tokens and empty groups.  Repeated rows are counted
    and returned as often as they come; other columns are ignored.
    """
    tokens = encode_pairs(docs, pair).withColumn("row", F.monotonically_increasing_id())
    with arrow_batches(docs.sparkSession, _BATCH_ROWS):
        tokens = stash(tokens, "token-pairs", compression="zstd")
        counts = count_links(tokens, pair)
    frequent = counts.orderBy(F.desc("n"), "link").limit(held).toPandas().sort_values("link")
    known, known_n, known_best = (frequent[c].to_numpy() for c in ("link", "n", "best"))
    width = len(pair.pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, aligned in _alignments(batch, pair):
                left, right, start = aligned.links()
                place, link = pd.factorize(aligned.a[left] * width + aligned.b[right])
                at = np.searchsorted(known, link)
                held_here = np.append(known, -1)[at] == link
                n = np.where(held_here, np.append(known_n, 0)[at], 0)[place]
                best = (held_here & np.append(known_best, False)[at].astype(bool))[place]
                other = np.flatnonzero(~held_here[place])
                yield pa.RecordBatch.from_pydict({
                    "row": batch.column("row")[rows],
                    "doc_id": batch.column("doc_id")[rows],
                    "n_a": np.diff(aligned.a_rows),
                    "n_b": np.diff(aligned.b_rows),
                    "n_groups": np.diff(_offsets(aligned.closed)[aligned.a_rows]),
                    "n_links": np.diff(start),
                    "n_best": np.diff(_offsets(best)[start]),
                    "count_sum": np.diff(_offsets(n)[start]),
                    "groups": pa.array(aligned.written(), pa.string()),
                    "other": pa.ListArray.from_arrays(np.searchsorted(other, start).astype(np.int32), link[place[other]]),
                })

    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    schema = f"row long, doc_id long, {', '.join(f'{c} long' for c in numbers)}, groups string, other array<long>"
    with arrow_batches(docs.sparkSession, _BATCH_ROWS):
        aligned = stash(tokens.mapInArrow(run, schema).withColumn("groups", keep(F.col("groups"))), "aligned")
    rare = (
        aligned.select("row", F.explode("other").alias("link")).join(counts, "link")
        .groupBy("row").agg(F.sum("n").alias("more"), F.count_if("best").alias("more_best"))
    )
    return aligned.join(rare, "row", "left").select(
        "doc_id", *numbers[:4],
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"),
        "groups",
    )
