"""Packs the tokens of documents into as few training sequences as it can.

Only the number of pieces of each length matters for a packing, so it is planned from
that one small histogram, whatever the number of documents: combinations that fill a
sequence exactly come first, the rest goes where it fits best. Pieces then find their
places by their rank among the pieces of the same length.
"""

from __future__ import annotations

import base64
import itertools
import os
import re
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.llm.tables import written
from retentio.llm.textbytes import Runs, Texts, in_blocks, ranges

CAPACITY, END = 1024, 2
SPECIAL = {"<|endoftext|>": 50256}  #: strings that are one token wherever they stand
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
KNOWN_WORDS = 400_000  #: words a worker keeps the ids of
#: UTF-8 of white space outside ASCII, and the control characters 28 to 31, as first bytes and all bytes
_WIDE = [chr(c) for c in (*range(0x1C, 0x20), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
_WIDE_FIRST = np.isin(np.arange(256), [c.encode()[0] for c in _WIDE])
_WIDE_BYTES = [c.encode() for c in _WIDE]


class Encoder:
    """Byte-level BPE ids of whole texts; the ids of a word are found once and kept.

    The split pattern always cuts between a word and the white space after it, so a word
    with the white space before it has the same ids wherever it stands.
    """

    def __init__(self, ranks_path: str):
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)
        self.encode, self.encode_whole = encoding.encode_ordinary, partial(encoding.encode, allowed_special="all")
        self.forget()

    def forget(self) -> None:
        self.hashes, self.where = np.zeros(0, dtype=np.uint64), np.zeros((0, 2), dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        found = [self.encode(w) for w in words]
        sizes = np.array([len(f) for f in found], dtype=np.int64)
        places = np.stack([np.cumsum(sizes) - sizes + len(self.ids), sizes], axis=1)
        self.ids = np.concatenate([self.ids, np.array([i for f in found for i in f], dtype=np.uint32)])
        both = np.concatenate([self.hashes, hashes])
        order = np.argsort(both, kind="stable")
        self.hashes, self.where = both[order], np.concatenate([self.where, places])[order]

    def __call__(self, texts: Texts) -> list[np.ndarray]:
        n, data = len(texts.first) - 1, texts.data
        # A word starts where the one before ended; what white space ends a text is a word too.
        start = np.concatenate([[0], texts.end])[:len(texts.end)]
        full = texts.first[:-1] < texts.first[1:]
        start[texts.first[:-1][full]] = texts.offsets[:-1][full]
        tail = texts.offsets[:-1].copy()
        tail[full] = texts.end[texts.first[1:][full] - 1]
        rest = np.flatnonzero(tail < texts.offsets[1:])
        owner = np.concatenate([np.repeat(np.arange(n), np.diff(texts.first)), rest])
        order = np.argsort(owner, kind="stable")
        start, end = np.concatenate([start, tail[rest]])[order], np.concatenate([texts.end, texts.offsets[1:][rest]])[order]
        owner = owner[order]
        hashes = texts.bytes.hash(start, end)
        if len(self.hashes) > KNOWN_WORDS:
            self.forget()
        at = np.minimum(np.searchsorted(self.hashes, hashes), max(0, len(self.hashes) - 1))
        new = np.flatnonzero(self.hashes[at] != hashes) if len(self.hashes) else np.arange(len(hashes))
        if len(new):
            kinds, one = np.unique(hashes[new], return_index=True)
            raw = data.tobytes()
            self._learn(kinds, [raw[a:b].decode() for a, b in zip(start[new[one]], end[new[one]], strict=True)])
            at = np.searchsorted(self.hashes, hashes)
        place = self.where[at]
        index, _ = ranges(place[:, 0], place[:, 1])
        sizes = np.bincount(owner, weights=place[:, 1], minlength=n).astype(np.int64)
        out = np.split(self.ids[index], np.cumsum(sizes)[:-1])
        raw, marks = data.tobytes(), [t.encode() for t in SPECIAL]
        odd = [np.flatnonzero(_WIDE_FIRST[data])]  # other white space may join what stands around it
        odd += [np.array([m.start() for m in re.finditer(re.escape(t), raw)], dtype=np.int64) for t in marks]
        for i in np.unique(np.searchsorted(texts.offsets, np.concatenate(odd), side="right") - 1):
            text = raw[texts.offsets[i]:texts.offsets[i + 1]]
            if any(w in text for w in (*_WIDE_BYTES, *marks)):
                out[i] = np.array(self.encode_whole(text.decode()), dtype=np.uint32)
        return out


_encoders: dict[str, Encoder] = {}  # of this worker process


def _pieces(ranks_path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(ranks_path) or _encoders.setdefault(ranks_path, Encoder(ranks_path))
        part, seen = TaskContext.get().partitionId(), np.zeros(CAPACITY + 1, dtype=np.int64)
        for batch in batches:
            for row, texts in in_blocks(batch.column(1)):
                out = []
                for i, ids in enumerate(encoder(texts)):
                    ids = np.append(ids, np.uint32(END)).astype("<u4")
                    cuts = [0, *range(len(ids) % CAPACITY or CAPACITY, len(ids) + 1, CAPACITY)]
                    for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                        out.append((row + i, k, a, b - a, zlib.crc32(ids[a:b]), seen[b - a]))
                        seen[b - a] += 1
                owner, *rest = (np.array(c, dtype=np.int64) for c in zip(*out, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner)), pa.array(rest[0].astype(np.int32)), *map(pa.array, rest[1:]),
                     pa.array(np.full(len(owner), part, dtype=np.int32))],
                    names=["id", "piece", "start", "length", "ids_crc32", "rank", "part"])
    return run


def _exact(gap: int, left: np.ndarray, size: int) -> list[int] | None:
    """``size`` lengths, up to three, with pieces left that add up to ``gap``."""
    if size < 2:
        return [gap] * size if (left[gap] > 0 if size else gap == 0) else None
    if size == 2:
        small = np.arange(1, gap // 2 + 1)
        good = small[(left[small] > 0) & (left[gap - small] > (small * 2 == gap))]
        return [int(gap - good[0]), int(good[0])] if len(good) else None
    for third in np.flatnonzero(left[:gap // 3 + 1]):
        left[third] -= 1
        two = _exact(gap - int(third), left, 2)
        left[third] += 1
        if two:
            return [*two, int(third)]
    return None


def plan(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Fillings of a sequence, as lists of lengths, and how many sequences get each.

    ``counts[n]`` is the number of pieces of length n. Every filling is used as often as
    its pieces last, so the plan grows with the number of lengths, not of pieces.

    Exact fillings of short pieces alone save sequences, unless long pieces need those to
    fill their gaps. So it is planned with and without them, and the smaller plan taken.
    """
    return min((_planned(counts, short) for short in (False, True)), key=lambda p: sum(times for _, times in p))


def _planned(counts: np.ndarray, short: bool) -> list[tuple[list[int], int]]:
    capacity, left, fillings = len(counts) - 1, counts.copy(), []
    lengths = [range(capacity, capacity // 2, -1), *[range(capacity // 2, 0, -1)] * short]
    for size, length in itertools.chain(*(itertools.product(range(4), part) for part in lengths)):
        while left[length]:
            left[length] -= 1
            others = _exact(capacity - length, left, size)
            left[length] += 1
            if others is None:
                break
            parts = [length, *others]
            times = int(min(left[p] // parts.count(p) for p in parts))
            fillings.append((parts, times))
            for p in parts:
                left[p] -= times
    open_: dict[int, list[tuple[list[int], int]]] = {}
    for length in range(capacity, 0, -1):
        while left[length]:
            gap = min((g for g in open_ if g >= length), default=None)
            if gap is None:
                each = int(min(capacity // length, left[length]))
                parts, times = [length] * each, int(left[length] // each)
                left[length] -= times * each
                gap = capacity - each * length
            else:
                before, room = open_[gap].pop()
                times = int(min(room, left[length]))
                if times < room:
                    open_[gap].append((before, room - times))
                if not open_[gap]:
                    del open_[gap]
                parts, gap = [*before, length], gap - length
                left[length] -= times
            open_.setdefault(gap, []).append((parts, times))
    return fillings + [f for group in open_.values() for f in group]


def packed(docs: DataFrame, ranks_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows ``(id_col, piece, start, length, ids_crc32, sequence_id, offset)``, one for each piece.

    A document is its ids and the end token, so null and empty texts are one token long.
    Only documents longer than a sequence are cut; all their pieces but the first are full.
    Each sequence is filled from offset 0 without gaps. ``ranks_path`` is a file of BPE
    ranks that every executor can open, by default in the folder ``$TOKENIZER_DIR``.
    Repeated rows are packed as often as they come.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    kind = docs.schema[id_col].dataType.simpleString()
    pieces = written(docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(
        _pieces(ranks_path), f"id {kind}, piece int, start long, length long, ids_crc32 long, rank long, part int"))
    groups = written(pieces.groupBy("length", "part").agg(F.count("*").alias("n")))
    counts = np.zeros(CAPACITY + 1, dtype=np.int64)
    for row in groups.groupBy("length").agg(F.sum("n").alias("n")).collect():  # a row for each length at most
        counts[row["length"]] = row["n"]

    slots, base, used = [], 0, np.zeros(CAPACITY + 1, dtype=np.int64)
    for parts, times in plan(counts):
        offset = 0
        for length in parts:
            slots.append((length, used[length], base, offset))
            used[length] += times
            offset += length
        base += times
    table = np.array(sorted(slots), dtype=np.int64).reshape(-1, 4)
    keys = (table[:, 0] << 48) + table[:, 1]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rank = (batch["before"] + batch["rank"]).to_numpy()
            slot = table[np.searchsorted(keys, (batch["length"].to_numpy() << 48) + rank, side="right") - 1]
            yield batch.drop(columns=["before", "rank"]).assign(sequence_id=slot[:, 2] + rank - slot[:, 1], offset=slot[:, 3])

    order = Window.partitionBy("length").orderBy("part")
    before = groups.select("length", "part", (F.sum("n").over(order) - F.col("n")).alias("before"))
    columns = "piece int, start long, length long, ids_crc32 long"
    return (pieces.join(before, ["length", "part"])
            .select("id", "piece", "start", "length", "ids_crc32", "before", "rank")
            .mapInPandas(place, f"id {kind}, {columns}, sequence_id long, offset long").withColumnRenamed("id", id_col))
