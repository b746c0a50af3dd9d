"""Encoding texts with a SentencePiece BPE vocabulary, and decoding them again.

Words are merged together in rounds on flat numpy arrays: in each round every
word applies its best merge, and the arrays are compacted, until no word has a
pair left to merge.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reeltally.llm.stash import stash

MARK = "▁"  # stands for a space inside pieces
NORMAL, BYTE, CONTROL, UNKNOWN = range(4)
UNKNOWN_TEXT = " ⁇ "
_NEVER = np.int32(2**31 - 1)
_WORDS_KEPT = 200_000
_CHUNK_CHARS = 1_000_000


def _each_byte(error: UnicodeError):
    """Every byte that is not part of a character becomes a replacement character."""
    return "�" * (error.end - error.start), error.end


codecs.register_error("each-byte", _each_byte)


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary: pieces in order of id, their scores and kinds.

    It carries plain lists, so executors need no copy of the model file.
    """

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a BPE model that keeps texts as they are, adds one space in front and falls back to bytes."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        probe = " Ａ  ﬁ x "
        if model.normalize(probe) != (" " + probe).replace(" ", MARK) or any(map(model.is_unused, ids)):
            raise ValueError(f"{path}: only models without text normalisation or unused pieces are supported")
        kinds = tuple(
            BYTE if model.is_byte(i) else CONTROL if model.is_control(i) else UNKNOWN if model.is_unknown(i) else NORMAL
            for i in ids
        )
        if kinds.count(BYTE) != 256:
            raise ValueError(f"{path}: only models with byte fallback are supported")
        return cls(tuple(map(model.id_to_piece, ids)), tuple(map(model.get_score, ids)), kinds)

    @cached_property
    def merges(self) -> _Merges:
        return _Merges(self)

    @cached_property
    def piece_bytes(self) -> list[bytes]:
        """What each id adds to a decoded text."""
        as_text = {CONTROL: lambda p: b"", UNKNOWN: lambda p: UNKNOWN_TEXT.encode(), BYTE: lambda p: bytes([int(p[3:5], 16)])}
        return [
            as_text.get(kind, lambda p: p.replace(MARK, " ").encode())(piece) for piece, kind in zip(self.pieces, self.kinds)
        ]

    def __getstate__(self):
        return {"pieces": self.pieces, "scores": self.scores, "kinds": self.kinds}

    def __setstate__(self, state):
        self.__dict__.update(state)


class _Merges:
    """Which pairs of symbols merge into which piece, and in what order."""

    def __init__(self, model: PieceModel):
        normal = [i for i, kind in enumerate(model.kinds) if kind == NORMAL]
        symbols = {model.pieces[i]: i for i in normal}
        self.width = len(model.pieces)
        for i in normal:  # characters that occur inside pieces only
            for c in model.pieces[i]:
                if c not in symbols:
                    symbols[c] = self.width
                    self.width += 1
        # Characters that stand side by side in some piece; no merge reaches across any others.
        beside = {symbols[a] * self.width + symbols[b] for i in normal for a, b in pairwise(model.pieces[i])}
        self.beside = np.array(sorted(beside), np.int64)
        order = np.unique([-model.scores[i] for i in normal], return_inverse=True)[1]
        rank = dict(zip(normal, order.tolist()))
        shared = np.bincount(order) > 1
        pairs, alone = [], {i for i in normal if shared[rank[i]]}
        for i in normal:
            piece = model.pieces[i]
            for cut in range(1, len(piece)):
                a, b = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                if a is not None and b is not None:
                    pairs.append((a * self.width + b, i))
                    # A merge that makes way for a better one must not run ahead in the same round.
                    alone.update(x for x in (a, b) if x in rank and rank[i] <= rank[x])
        pairs.sort()
        self.keys = np.array([k for k, _ in pairs], np.int64)
        self.made = np.array([i for _, i in pairs], np.int64)
        self.rank_of = np.full(self.width, _NEVER, np.int32)
        self.rank_of[normal] = order
        self.alone = np.zeros(self.width, bool)
        self.alone[list(alone)] = True
        self.byte_ids = np.array([i for i, kind in enumerate(model.kinds) if kind == BYTE])
        self.symbol_of = np.full(0x110000, -1, np.int32)
        for text, i in symbols.items():
            if len(text) == 1:
                self.symbol_of[ord(text)] = i
        self.n_pieces = len(model.pieces)
        # Texts can be cut where no merge reaches across: before a mark that follows another
        # character, and around line breaks and tabs, if no piece says otherwise.
        across = any(re.search(f"[^{MARK}]{MARK}", model.pieces[i]) for i in normal)
        alone_chars = "".join(c for c in "\n\r\t" if not any(c in model.pieces[i] for i in normal))
        inner = f"[^{MARK}{alone_chars}]"
        self.splitter = re.compile(r"(?s).+" if across else f"{MARK}+{inner}*|{inner}+|[{alone_chars or MARK}]")

    def _pairs(self, left: np.ndarray, right: np.ndarray, together: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging each left symbol with its right one, if they stand ``together``."""
        key = np.where(together & (left >= 0) & (right >= 0), left * self.width + right, -1)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        made = np.where(self.keys[at] == key, self.made[at], -1)
        return np.where(made >= 0, self.rank_of[made], _NEVER), made

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and the number of ids of each word."""
        char = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        whole = np.repeat(np.arange(len(words)), [len(w) for w in words])
        symbol = self.symbol_of[char]
        key = symbol[:-1].astype(np.int64) * self.width + symbol[1:]
        at = np.minimum(np.searchsorted(self.beside, key), len(self.beside) - 1)
        joined = (self.beside[at] == key) & (symbol[:-1] >= 0) & (symbol[1:] >= 0) & (whole[1:] == whole[:-1])
        # Each part of a word that merges by itself counts as a word from here on.
        word = np.concatenate([[0], np.cumsum(~joined)]) if len(symbol) else whole
        home = whole[np.flatnonzero(np.append(True, ~joined))] if len(symbol) else whole
        # Characters without a symbol never merge; they are kept as negative numbers.
        symbol = np.where(symbol < 0, -1 - char.astype(np.int64), symbol)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        # Every symbol knows how it would merge with the next one.
        rank, made = self._pairs(symbol, np.append(symbol[1:], -1), np.append(word[1:] == word[:-1], False))
        while len(symbol):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
            on = best != _NEVER
            if not on.all():
                done.append((symbol[~on], word[~on]))
                symbol, word, rank, made, best = (x[on] for x in (symbol, word, rank, made, best))
                if not len(symbol):
                    break
            at = np.flatnonzero(rank == best)
            # Of overlapping pairs, such as in "aaa", every other one merges, from the left.
            run = np.flatnonzero(np.append(True, np.diff(at) > 1))
            offset = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
            first = np.append(True, word[at][1:] != word[at][:-1])
            at = at[np.where(self.alone[made[at]], first, offset % 2 == 0)]
            symbol[at] = made[at]
            stay = np.ones(len(symbol), bool)
            stay[at + 1] = False
            symbol, word, rank, made = symbol[stay], word[stay], rank[stay], made[stay]
            # Only pairs with a new symbol have changed.
            new = at - np.arange(len(at))
            changed = np.concatenate([new, new[new > 0] - 1])
            after = np.minimum(changed + 1, len(symbol) - 1)
            together = (word[after] == word[changed]) & (after > changed)
            rank[changed], made[changed] = self._pairs(symbol[changed], symbol[after], together)
        if not done:
            return np.zeros(0, np.int32), np.zeros(len(words), np.int64)
        symbol, word = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return self._with_bytes(symbol[order], home[word[order]], len(words))

    def _with_bytes(self, symbol: np.ndarray, word: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters that are no piece by the ids of their UTF-8 bytes."""
        odd = np.flatnonzero((symbol < 0) | (symbol >= self.n_pieces))
        if len(odd):
            chars = {i: chr(-1 - s) if s < 0 else chr(int(np.flatnonzero(self.symbol_of == s)[0])) for i, s in zip(odd, symbol[odd])}
            size = np.ones(len(symbol), np.int64)
            size[odd] = [len(chars[i].encode()) for i in odd]
            word = np.repeat(word, size)
            start = np.cumsum(size) - size
            symbol = np.repeat(symbol, size)
            for i in odd:
                symbol[start[i] : start[i] + size[i]] = self.byte_ids[list(chars[i].encode())]
        return symbol.astype(np.int32), np.bincount(word, minlength=n_words)


class _Numbers(dict):
    """Numbers words in the order they first turn up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class Encoder:
    """Encodes texts, remembering the ids of a bounded number of words."""

    def __init__(self, model: PieceModel):
        self.merges = model.merges
        self._forget()

    def _forget(self) -> None:
        self.numbers = _Numbers()
        self.ids, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids of each text."""
        if len(self.numbers) > _WORDS_KEPT:
            self._forget()
        split = self.merges.splitter.findall
        known = len(self.numbers)
        words_of = [split(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        counts = np.array([len(w) for w in words_of], np.int64)
        number = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(words_of)), np.int64, counts.sum())
        new = list(self.numbers)[known:]
        if new:
            ids, sizes = self.merges.encode(new)
            self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
        size = self.sizes[number]
        ends = np.cumsum(size)
        start = np.cumsum(self.sizes) - self.sizes
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(start[number] - (ends - size), size)
        text = np.repeat(np.arange(len(texts)), counts)
        return self.ids[at], np.bincount(text, size, len(texts)).astype(np.int64)


def decode(model: PieceModel, ids: list[int]) -> str:
    """Text of the ids, without the space that encoding put in front."""
    table = model.piece_bytes
    text = b"".join(map(table.__getitem__, ids)).decode("utf-8", "each-byte")
    if text.startswith(" "):
        first = next(i for i in ids if model.kinds[i] != CONTROL)
        if model.kinds[first] == NORMAL:
            return text[1:]
    return text


def _runs(sizes: list[int], limit: int) -> Iterator[slice]:
    first, total = 0, 0
    for i, size in enumerate(sizes):
        if i > first and total + size > limit:
            yield slice(first, i)
            first, total = i, 0
        total += size
    if first < len(sizes):
        yield slice(first, len(sizes))


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Token ids of every whole text: (doc_id, ids), one row per row of ``docs`` (doc_id, text).

    No begin or end ids are added.  A null or empty text has no ids.  The ids are
    written once: otherwise a Python step on them, such as decoding, would run
    next to this one, with twice as many Python processes in memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model)
        for batch in batches:
            texts = batch.column("text").fill_null("").to_pylist()
            for rows in _runs([len(t) for t in texts], _CHUNK_CHARS):
                ids, sizes = encoder.encode(texts[rows])
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": batch.column("doc_id")[rows], "ids": pa.ListArray.from_arrays(offsets, ids)}
                )

    return stash(docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>"), "piece-ids", compression="zstd")


def decode_documents(tokens: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``decoded``, the text of ``ids``, to (doc_id, ids).  Null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("ids")
            sizes = column.value_lengths().fill_null(0).to_pylist()
            for rows in _runs(sizes, _CHUNK_CHARS):
                part = batch[rows]
                texts = [decode(model, ids or []) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "decoded"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded string")
