"""Aligns the tokens of two tokenizers in every text, and tells how usual each pair is in the corpus.

Two tokens are linked where they end at the same byte. The shorter of such tokens ends the
longer one, so the vocabularies alone bound the pairs that can occur. A minimal perfect
hash numbers these pairs. Each task counts its links in one dense vector, a tree of tasks
adds the vectors up, and a second pass aligns the documents again and looks the counts up.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.packing import Encoder
from retentio.llm.tables import tree_summed, written
from retentio.llm.textbytes import in_blocks, mixed

BLOCK_BYTES = 1 << 19  #: packed ids aligned at a time


def rank_tokens(ranks_path: str) -> list[bytes]:
    """The bytes of each id of a file of byte-level BPE ranks."""
    with open(ranks_path, "rb") as lines:
        ranks = {int(b): base64.b64decode(a) for a, b in map(bytes.split, lines)}
    return [ranks.get(i, b"") for i in range(max(ranks) + 1)]


def piece_tokens(pieces_path: str) -> list[bytes]:
    """The bytes of each id of a sentencepiece model, its space mark as a space."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
    return [bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i)
            else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]


def possible_pairs(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """All pairs of tokens of which one ends the other, as ``a << 32 | b``."""
    ids_a, ids_b, pairs = defaultdict(list), defaultdict(list), []
    for tokens, ids in ((a, ids_a), (b, ids_b)):
        for i, token in enumerate(tokens):
            if token:
                ids[token].append(i)
    for token, own in ids_a.items():
        for k in range(len(token)):
            pairs += [i << 32 | j for j in ids_b.get(token[k:], ()) for i in own]
    for token, own in ids_b.items():
        for k in range(1, len(token)):
            pairs += [i << 32 | j for i in ids_a.get(token[k:], ()) for j in own]
    return np.array(pairs, dtype=np.uint64)


class PerfectHash:
    """Numbers distinct keys from 0 without gaps.

    Each level deals the keys left to twice as many slots; a key alone in its slot stays
    there, the others go to the next level. The keys are kept to verify what is looked up.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, self.keys, left, placed = [], np.zeros(len(keys), dtype=np.uint64), keys, 0
        while len(left):
            slot = self._slot(left, len(self.levels), 2 * len(left))
            alone = np.bincount(slot, minlength=2 * len(left)) == 1
            self.levels.append(np.where(alone, np.cumsum(alone) - 1 + placed, -1).astype(np.int32))
            number = self.levels[-1][slot]
            self.keys[number[number >= 0]] = left[number >= 0]
            left, placed = left[number < 0], placed + int(alone.sum())

    @staticmethod
    def _slot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(keys + np.uint64(level * 0x9E3779B1)) % np.uint64(size)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; keys that the hash was not built from raise a KeyError."""
        out, left = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys))
        for k, numbers in enumerate(self.levels):
            out[left] = numbers[self._slot(keys[left], k, len(numbers))]
            left = left[out[left] < 0]
        if len(left) or (self.keys[out] != keys).any():
            raise KeyError("a pair of tokens that cannot end together")
        return out


_encoders: dict[tuple[str, str], tuple] = {}  # of this worker process


def _encoder(ranks_path: str, pieces_path: str) -> tuple:
    if (ranks_path, pieces_path) not in _encoders:
        import sentencepiece

        ranks = Encoder(ranks_path)
        ranks.encode_whole = ranks.encode  # special tokens in a text are plain text here
        model = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        _encoders[ranks_path, pieces_path] = (
            ranks, model, pa.array(rank_tokens(ranks_path), pa.large_binary()), pa.array(piece_tokens(pieces_path), pa.large_binary()))
    return _encoders[ranks_path, pieces_path]


def _spelled(tokens: pa.Array, ids: list[np.ndarray]) -> list[bytes]:
    """The joined bytes of each list of ids."""
    joined = tokens.take(pa.array(np.concatenate(ids)))
    ends = np.frombuffer(joined.buffers()[1], dtype=np.int64)[np.cumsum([0, *map(len, ids)])]
    data = joined.buffers()[2]
    return [data[a:b].to_pybytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]


def _number(vocabulary: int) -> np.dtype:
    """How ids are written between the passes: in two bytes, if the vocabulary allows it."""
    return np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")


def _packed(ids: list[np.ndarray], number: np.dtype) -> pa.Array:
    ends = np.cumsum([0, *map(len, ids)]).astype(np.int32) * number.itemsize
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends), pa.py_buffer(np.concatenate(ids).astype(number))])


def _unpacked(column: pa.Array, number: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all rows, and where each row's begin and the last one's end."""
    ends = np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset:column.offset + len(column) + 1] // number.itemsize
    data = column.buffers()[2]
    ids = np.frombuffer(data, dtype=number)[ends[0]:ends[-1]] if data is not None and ends[0] < ends[-1] else np.zeros(0, dtype=number)
    return ids.astype(np.int64), (ends - ends[0]).astype(np.int64)


def _encode(ranks_path: str, pieces_path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, model, ranks, pieces = _encoder(ranks_path, pieces_path)
        none = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for row, texts in in_blocks(batch.column(1)):
                raw = [texts.data[a:b].tobytes() for a, b in zip(texts.offsets[:-1], texts.offsets[1:], strict=True)]
                a = encoder(texts)
                b = [np.array(ids, dtype=np.int64) for ids in model.encode([t[1:].decode() for t in raw], num_threads=1)]
                same = [x == t == y for t, x, y in zip(raw, _spelled(ranks, a), _spelled(pieces, b), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(raw)),
                     *(_packed([ids if s else none for ids, s in zip(side, same, strict=True)], _number(len(tokens)))
                       for side, tokens in ((a, ranks), (b, pieces)))],
                    names=["id", "a", "b"])
    return run


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of whole rows with about ``BLOCK_BYTES`` of packed ids; a longer row is a slice of its own."""
    ends, row = np.cumsum(pc.binary_length(batch.column("a")).to_numpy(zero_copy_only=False).astype(np.int64)), 0
    while row < len(ends):
        before = ends[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, side="right")))
        yield batch.slice(row, end - row)
        row = end


def _common_ends(ids: list[np.ndarray], sizes: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """The positions of the tokens of both sides that end together."""
    ends, last = [np.cumsum(size[i]) for i, size in zip(ids, sizes, strict=True)], []
    for own, other in (ends, ends[::-1]):
        here = np.zeros(int(other[-1]) + 1 if len(other) else 1, dtype=bool)
        here[other] = True
        last.append(np.flatnonzero(here[own]))
    return last


def aligned(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks_path: str | None = None,
            pieces_path: str | None = None, summary: bool = False) -> DataFrame:
    """Rows ``(id_col, a, b, a_last, b_last, count, best)``, one for each document.

    ``a`` and ``b`` are the ids that a byte-level BPE and a sentencepiece model give a space
    and the text. The tokens at the positions ``a_last`` and ``b_last`` end at the same byte
    and are linked; ``count`` tells how many links of the corpus join the same two ids, and
    ``best`` whether no other partner of the ``b`` id has more. Null and empty texts, and
    texts that one of the two doesn't give back byte by byte, have empty lists. Repeated
    rows count each time, null ids are kept, and other columns are not read. The files
    default to those of the folder ``TOKENIZER_DIR``.

    With ``summary`` the lists give way to counts and a digest: ``n_a``, ``n_b``,
    ``n_groups``, ``n_links``, ``n_best``, ``count_sum`` and ``groups_sha256``. Links cut both
    lists of tokens into groups, written as ``a1,a2|b1;a3|b2,b3``; the digest is the SHA-256
    of that, or an empty text where there are no tokens.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces_path = pieces_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    kind = docs.schema[id_col].dataType.simpleString()
    spaced = F.when(F.col(text_col) != "", F.concat(F.lit(" "), F.col(text_col)))
    encoded = written(docs.select(id_col, spaced).mapInArrow(
        _encode(ranks_path, pieces_path), f"id {kind}, a binary, b binary"))

    tokens = rank_tokens(ranks_path), piece_tokens(pieces_path)
    sizes = tuple(np.array([len(t) for t in side]) for side in tokens)
    number = PerfectHash(possible_pairs(*tokens))

    def links(block: pa.RecordBatch) -> tuple[list[np.ndarray], list[np.ndarray], list[np.ndarray], np.ndarray]:
        """Of both sides: ids, where rows begin, and positions of linked tokens; and the number of each link's pair."""
        ids, begins = zip(*(_unpacked(block.column(c), _number(len(t))) for c, t in zip("ab", tokens, strict=True)), strict=True)
        last = _common_ends(ids, sizes)
        a, b = (i[at].astype(np.uint64) for i, at in zip(ids, last, strict=True))
        return ids, begins, last, number(a << np.uint64(32) | b)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(number.keys), dtype=np.int64)
        for batch in batches:
            for block in _blocks(batch):
                counts += np.bincount(links(block)[3], minlength=len(counts))
        yield pa.RecordBatch.from_arrays([pa.array([counts.tobytes()], pa.binary())], names=["vector"])

    counts = tree_summed(encoded.select("a", "b").mapInArrow(count, "vector binary"), np.zeros(len(number.keys), dtype=np.int64))
    partner = (number.keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
    most = np.zeros(len(tokens[1]), dtype=np.int64)
    np.maximum.at(most, partner, counts)
    best = counts == most[partner]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _blocks(batch):
                ids, begins, last, pair = links(block)
                starts = [np.searchsorted(at, begin).astype(np.int32) for at, begin in zip(last, begins, strict=True)]
                owner = np.repeat(np.arange(len(block)), np.diff(starts[0]))
                placed = [(at - begin[owner]).astype(np.int32) for at, begin in zip(last, begins, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [block.column(0), *(pa.ListArray.from_arrays(begin.astype(np.int32), pa.array(i.astype(np.int32)))
                                        for i, begin in zip(ids, begins, strict=True)),
                     *(pa.ListArray.from_arrays(starts[0], pa.array(c)) for c in (*placed, counts[pair], best[pair]))],
                    names=[id_col, "a", "b", "a_last", "b_last", "count", "best"])

    columns = ("n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string" if summary else
               "a array<int>, b array<int>, a_last array<int>, b_last array<int>, count array<bigint>, best array<boolean>")
    return encoded.mapInArrow((lambda batches: _summarized(look_up(batches))) if summary else look_up, f"`{id_col}` {kind}, {columns}")


def _summarized(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table, size = None, 0
    for block in blocks:
        width = [pc.list_value_length(block.column(c)).to_numpy(zero_copy_only=False) for c in ("a", "b", "a_last")]
        begin = [np.cumsum(w) - w for w in width]
        ids = [block.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("a", "b")]
        last = [block.column(f"{c}_last").flatten().to_numpy(zero_copy_only=False) + np.repeat(first, width[2])
                for c, first in zip("ab", begin, strict=False)]
        if most := max([0, *(int(i.max()) + 1 for i in ids if len(i))]):
            if most > size:
                size = most
                table = pa.array([f"{i}{mark}" for mark in ",|;" for i in range(size)], pa.large_string())
            # A group's tokens of a come after those of b in the groups before it, and its own b after them.
            after = [np.searchsorted(end, np.arange(len(i))) for i, end in zip(ids, last, strict=True)]
            order = np.empty(len(ids[0]) + len(ids[1]), dtype=np.int64)
            for k, mark in enumerate((1, 2)):
                ids[k][last[k]] += mark * size
            order[np.arange(len(ids[0])) + np.concatenate([[0], last[1] + 1])[after[0]]] = ids[0]
            order[np.arange(len(ids[1])) + (last[0] + 1)[after[1]]] = ids[1]
            joined = table.take(pa.array(order))
            cut = np.frombuffer(joined.buffers()[1], dtype=np.int64)[np.cumsum([0, *(width[0] + width[1])])]
            data = memoryview(joined.buffers()[2])
            digests = [hashlib.sha256(data[a:b - 1]).hexdigest() if a < b else "" for a, b in zip(cut[:-1], cut[1:], strict=True)]
        else:
            digests = [""] * len(block)
        added = []
        for name in ("best", "count"):
            total = np.cumsum([0, *block.column(name).flatten().to_numpy(zero_copy_only=False).astype(np.int64)])
            added.append(total[begin[2] + width[2]] - total[begin[2]])
        yield pa.RecordBatch.from_arrays(
            [block.column(0), *(pa.array(c.astype(np.int64)) for c in (width[0], width[1], width[2], width[2], *added)),
             pa.array(digests, pa.string())],
            names=[block.schema.names[0], "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])
