"""Hashes of all words in a column of texts, computed on its UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones((2, 1), np.uint64)

# Bytes that end a word: space, tab and the line breaks \n \v \f \r.
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _base_powers(n: int) -> np.ndarray:
    global _powers
    if _powers.shape[1] < n:
        steps = np.full((2, max(n, CHUNK_BYTES + 1)), [[_BASE], [_INVERSE]], np.uint64)
        steps[:, 0] = 1
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that all bits depend on each other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Chunk(NamedTuple):
    """Whole texts of some rows in a row: ``first`` is the first row's number."""

    first: int
    n_rows: int
    data: np.ndarray
    offsets: np.ndarray


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Runs of rows with up to ``limit`` bytes of text, or one row with more.  Null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, first + 65_000)
        yield Chunk(first, last - first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


class Words(NamedTuple):
    """Start, end and row of every word; ``sums`` gives the hash of any span of bytes."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    sums: np.ndarray

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the bytes from ``start`` to ``end``, wherever they stand."""
        value = (self.sums[end] - self.sums[start]) * _base_powers(len(self.sums))[1, start]
        return mix(value + (end - start).astype(np.uint64))


def words(chunk: Chunk, between: np.ndarray = SPACE) -> Words:
    """Words of a chunk: runs of bytes that ``between`` (256 flags) does not hold for."""
    inside = ~between[chunk.data]
    edge = np.zeros(len(inside) + 1, bool)
    edge[chunk.offsets] = True
    start = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate([[False], inside[:-1]])))
    end = np.flatnonzero(inside & (edge[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    row = np.searchsorted(chunk.offsets, start, "right") - 1
    sums = np.zeros(len(inside) + 1, np.uint64)
    np.cumsum((chunk.data + np.uint64(1)) * _base_powers(len(sums))[0, : len(inside)], out=sums[1:])
    return Words(start, end, row, sums)
