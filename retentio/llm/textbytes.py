"""Words of whole text columns as byte ranges, with hashes of any run of bytes or words.

All of it is numpy over the column's UTF-8 buffer: no Python object is made for a word.
White space is the space and the bytes 9 to 13, so no word ever splits a character.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256)
_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _INVERSE):
        p = np.full(size, base, dtype=np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


class Runs:
    """Hashes of any run of a sequence of codes, from one running sum over the sequence."""

    def __init__(self, codes: np.ndarray):
        size = 1 << max(20, int(len(codes) + 1).bit_length())
        self.power, self.inverse = _powers(size)
        self.total = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * self.power[:len(codes)], out=self.total[1:])

    def raw(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.total[end] - self.total[start]) * self.inverse[start]

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed(self.raw(start, end) + np.asarray(end - start).astype(np.uint64))

    def hash_without(self, start: np.ndarray, end: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Hash of the run from ``start`` to ``end`` with the element ``at`` taken out."""
        rest = self.raw(at + 1, end) * self.power[at - start]
        return mixed(self.raw(start, at) + rest + np.asarray(end - start - 1).astype(np.uint64))


class Texts:
    """The words of several texts: ``start`` and ``end`` bytes, ``first[i]:first[i + 1]`` of text i."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool):
        self.data = _LOWER[data] if lower else data
        self.offsets = offsets
        solid = ~_SPACE[self.data]
        begins, ends = solid.copy(), solid.copy()
        begins[1:] &= ~solid[:-1]
        ends[:-1] &= ~solid[1:]
        full = offsets[:-1] < offsets[1:]
        edge = offsets[:-1][full]
        begins[edge] = solid[edge]
        edge = offsets[1:][full] - 1
        ends[edge] = solid[edge]
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, offsets)
        self.bytes = Runs(_CODES[self.data])

    def words(self) -> np.ndarray:
        return self.bytes.hash(self.start, self.end)


def in_blocks(column: pa.Array | pa.ChunkedArray, lower: bool = False, size: int = 1 << 20
              ) -> Iterator[tuple[int, Texts]]:
    """Cuts a string column into blocks of about ``size`` bytes of whole texts; nulls are empty.

    Yields the number of the block's first row with its texts. A longer text is a block
    of its own.
    """
    for_rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    for_rows = for_rows.cast(pa.large_string()).fill_null("")
    _, offsets, data = for_rows.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[for_rows.offset:for_rows.offset + len(for_rows) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(for_rows):
        end = max(row + 1, int(np.searchsorted(at, at[row] + size, side="right")) - 1)
        yield row, Texts(raw[at[row]:at[end]], at[row:end + 1] - at[row], lower)
        row = end


def ranges(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the given ranges in a row, and the range that each belongs to."""
    owner = np.repeat(np.arange(len(starts)), lengths)
    before = np.cumsum(lengths) - lengths
    return np.arange(len(owner)) - before[owner] + starts[owner], owner
