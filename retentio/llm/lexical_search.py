"""Ranked search for the documents that share the rarest terms with a text.

Documents are searched in blocks. A block's posting lists stand one after the other, with a
sparse table that gives the highest impact of any range of a list. The sum of these maxima
over a text's terms bounds the score of every document in an interval. The most promising
interval is taken first and split at the document with the highest impact; once no interval
can hold a better document than those found, the rest of the block is skipped.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.llm.tables import tree_summed, written
from retentio.llm.textbytes import Texts, in_blocks, ranges

ITEMS = 2_000  #: texts searched for in one pass over the documents
BLOCK_POSTINGS = 1 << 20  #: postings indexed at a time
WHOLE = 1 << 13  #: postings of an interval that is scored at once instead of being split
MERGED = 256  #: groups of tasks whose findings are merged first
NO_ID = 2**63 - 1  #: stands for a null id, which comes after all others

#: Bytes of terms, ASCII letters and digits and all of other characters, stay; the rest becomes white space.
_TERM_BYTES = np.array([b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], dtype=np.uint8)


def _terms(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For blocks of texts: the first row, the hashes of all terms, and how many each text has."""
    for row, texts in in_blocks(column):
        found = Texts(_TERM_BYTES[texts.data], texts.offsets, lower=True)
        yield row, found.words(), np.diff(found.first)


def _postings(known: np.ndarray):
    """Rows of each document: id, number of terms, and which of the sorted hashes ``known`` it has how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, terms, counts in _terms(batch.column(1)):
                at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
                hit = known[at] == terms
                both, times = np.unique(np.repeat(np.arange(len(counts)), counts)[hit] * len(known) + at[hit], return_counts=True)
                ends = np.searchsorted(both, np.arange(len(counts) + 1) * len(known)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(counts)), pa.array(counts),
                     *(pa.ListArray.from_arrays(ends, pa.array(c.astype(np.int32))) for c in (both % len(known), times))],
                    names=["id", "n", "terms", "times"])
    return run


def _tallied(kinds: int):
    """One vector: documents with each term, documents with any, and terms of all documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(kinds + 2, dtype=np.int64)
        for batch in batches:
            n = batch.column("n").to_numpy()
            total[:kinds] += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=kinds)
            total[kinds:] += (n > 0).sum(), n.sum()
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["vector"])
    return run


class ImpactIndex:
    """Posting lists of some documents, by term and ascending id, with range maxima of their impacts."""

    def __init__(self, ids: np.ndarray, widths: np.ndarray, terms: np.ndarray, impacts: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, place = ids[order], np.empty(len(ids), dtype=np.int64)
        place[order] = np.arange(len(ids))
        keys = terms.astype(np.int64) * len(ids) + np.repeat(place, widths)
        order = np.argsort(keys)
        self.keys, self.impacts = keys[order], impacts[order]
        levels = max(1, int(np.bincount(terms).max()).bit_length()) if len(terms) else 1
        self.highest = np.tile(np.arange(len(keys), dtype=np.int32), (levels, 1))
        for k in range(1, levels):  # level k holds the place of the highest of 2 ** k postings
            half, below = 1 << (k - 1), self.highest[k - 1]
            a, b = below[:-half], below[half:]
            self.highest[k, :-half] = np.where(self.impacts[a] >= self.impacts[b], a, b)

    def _interval(self, low: int, high: int, a: np.ndarray, b: np.ndarray, weights: np.ndarray) -> tuple:
        """An interval of documents, as it is queued: no document in it comes before its first two entries."""
        full = np.flatnonzero(a < b)
        first, last = a[full], b[full]
        level = np.frexp(last - first)[1] - 1
        x, y = self.highest[level, first], self.highest[level, last - (1 << level)]
        top = np.where(self.impacts[x] >= self.impacts[y], x, y)
        impacts = weights[full] * self.impacts[top]
        split = int(self.keys[top[np.argmax(impacts)]] % len(self.ids)) if len(full) else low
        return -int(impacts.sum()), int(self.ids[low]), low, high, split, a, b

    def search(self, terms: np.ndarray, weights: np.ndarray, most: int, found: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """The first ``most`` of ``found`` and this index, all as ``(-score, id)`` in order."""
        base = terms * len(self.ids)
        queue = [self._interval(0, len(self.ids), *np.searchsorted(self.keys, [base, base + len(self.ids)]), weights)]
        while queue and queue[0][0] < 0 and (len(found) < most or queue[0][:2] < found[-1]):
            _, _, low, high, split, a, b = heapq.heappop(queue)
            if (b - a).sum() <= WHOLE or high - low == 1:
                at, owner = ranges(a, b - a)
                scores = np.bincount(self.keys[at] - base[owner] - low, weights[owner] * self.impacts[at], high - low).astype(np.int64)
                good = np.flatnonzero(scores >= (max(1, -found[-1][0]) if len(found) == most else 1))
                good = good[np.argsort(-scores[good], kind="stable")[:most]]
                found = sorted([*found, *zip((-scores[good]).tolist(), self.ids[low + good].tolist(), strict=True)])[:most]
                continue
            at = np.searchsorted(self.keys, base + split)
            held = (at < b) & (self.keys[np.minimum(at, len(self.keys) - 1)] == base + split)
            score = int((weights[held] * self.impacts[at[held]]).sum())
            found = sorted([*found, (-score, int(self.ids[split]))])[:most] if score else found
            for part in ((low, split, a, at), (split + 1, high, at + held, b)):
                if part[0] < part[1]:
                    heapq.heappush(queue, self._interval(*part, weights))
        return found


def _search(items: list[tuple[np.ndarray, np.ndarray]], most: int, docs: int, length: int):
    """Rows of the best documents of this task for each item of ``items`` ``(terms, weights)``."""
    def indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[ImpactIndex]:
        for batch in batches:
            widths = pc.list_value_length(batch.column("terms")).to_numpy()
            ends, row = np.cumsum(widths), 0
            while row < len(ends):
                before = ends[row - 1] if row else 0
                end = max(row + 1, int(np.searchsorted(ends, before + BLOCK_POSTINGS, side="right")))
                part = batch.slice(row, end - row)
                terms, times = (part.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
                size = 10 + 90 * part.column("n").to_numpy() * docs // length
                yield ImpactIndex(part.column("id").to_numpy(), widths[row:end], terms,
                                  1_000_000_000 * times // (1000 * times + 8 * np.repeat(size, widths[row:end])))
                row = end

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[list[tuple[int, int]]] = [[] for _ in items]
        for index in indexes(batches):
            found = [index.search(*item, most, best) for item, best in zip(items, found, strict=True)]
        rows = [(k, -score, doc) for k, best in enumerate(found) for score, doc in best]
        item, score, doc = (np.array(c, dtype=np.int64) for c in zip(*rows, strict=True)) if rows else [np.zeros(0, dtype=np.int64)] * 3
        part = np.full(len(item), TaskContext.get().partitionId() % MERGED)
        yield pa.RecordBatch.from_arrays([*map(pa.array, (part, item, score, doc))], names=["part", "item", "score", "doc"])
    return run


def ranked(docs: DataFrame, items: DataFrame, most: int = 10, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Rows ``(item_col, rank, id_col, score)``: the ``most`` best documents for the text of each item.

    Terms are runs of ASCII letters, digits and characters outside ASCII, A to Z in lower
    case. A term weighs more the fewer documents have it, and counts for more the more often
    it stands in a document and the shorter that is. Only scores above 0 are returned; equal
    ones come by ascending id, null ids last. Rows of ``docs`` with one id are documents of
    their own; rows of ``items`` with one id are one item. Null and empty texts have no
    terms: they are neither found nor find anything.
    """
    spark, kind = docs.sparkSession, items.schema[item_col].dataType.simpleString()
    texts = items.groupBy(F.col(item_col).alias("item")).agg(F.array_join(F.collect_set(item_text_col), "\n").alias("text"))
    docs = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_col).alias("text"))
    results = []
    for group in batched(texts.toLocalIterator(), ITEMS):
        queries = []
        for _, terms, counts in _terms(pa.array([r["text"] for r in group], pa.string())):
            queries += [np.unique(t) for t in np.split(terms, np.cumsum(counts)[:-1])]
        known = np.unique(np.concatenate(queries))
        if not len(known):
            continue
        postings = written(docs.mapInArrow(_postings(known), "id long, n long, terms array<int>, times array<int>"))
        *having, n_docs, length = tree_summed(
            postings.select("n", "terms").mapInArrow(_tallied(len(known)), "vector binary"), np.zeros(len(known) + 2, dtype=np.int64)).tolist()
        weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * np.array(having) + 1))).astype(np.int64)
        places = [np.searchsorted(known, q) for q in queries]
        names = spark.createDataFrame([(k, r["item"]) for k, r in enumerate(group)], f"item long, `{item_col}` {kind}")
        best = postings.mapInArrow(_search([(p, weights[p]) for p in places], most, n_docs, max(1, length)),
                                   "part long, item long, score long, doc long")
        for keys in (["item", "part"], ["item"]):
            order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc")
            best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
        results.append(best.join(names, "item").select(
            item_col, "rank", F.nullif("doc", F.lit(NO_ID)).alias(id_col), "score"))
    empty = spark.createDataFrame([], f"`{item_col}` {kind}, rank int, `{id_col}` long, score long")
    return reduce(DataFrame.unionByName, results) if results else empty
