"""Text features for the corpus classifiers: document statistics and telling words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.textbytes import Runs, Texts, in_blocks

PREFIXES = (4, 6)  #: bytes of a word's start that count as features of their own, for inflected words

STATISTICS = ("log_words", "word_bytes", "upper", "digits", "symbols", "stops", "other_marks", "high_bytes",
              "line_words", "repeated_lines", "kinds", "repeated_neighbours", "repeated_triples", "short_words")

_BYTES = np.arange(256)
_GROUPS = [
    (_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 48) & (_BYTES <= 57), np.isin(_BYTES, list(b"#*$%&|<>@{}[]\\^~_=+")),
    np.isin(_BYTES, list(b".,;:")), np.isin(_BYTES, list(b"!?\"'()-/")), _BYTES >= 128]


def _kinds(hashes: np.ndarray) -> int:
    ordered = np.sort(hashes)
    return len(ordered) and int((ordered[1:] != ordered[:-1]).sum()) + 1


SURFACE = 8  #: the first of the statistics, which need no work for single texts


def surface(texts: Texts) -> np.ndarray:
    """The first ``SURFACE`` statistics of each text."""
    words = np.diff(texts.first)
    size, solid = np.maximum(words, 1), np.zeros(len(words))
    np.add.at(solid, np.repeat(np.arange(len(words)), words), texts.end - texts.start)
    out = np.zeros((len(words), SURFACE))
    out[:, 0], out[:, 1] = np.log1p(words), solid / size
    for k, members in enumerate(_GROUPS):
        before = np.concatenate([[0], np.cumsum(members[texts.data])])
        out[:, 2 + k] = np.diff(before[texts.offsets]) / np.maximum(solid, 1)
    return out


def statistics(texts: Texts) -> np.ndarray:
    """A row of ``STATISTICS`` for each text: shares and logarithms, 0 for a text without words."""
    hashes = texts.words()
    out = np.hstack([surface(texts), np.zeros((len(texts.first) - 1, len(STATISTICS) - SURFACE))])
    breaks = np.flatnonzero(texts.data == 10)
    triples = Runs(hashes)
    for i, (a, b) in enumerate(zip(texts.first[:-1], texts.first[1:], strict=True)):
        if a == b:
            continue
        own = breaks[np.searchsorted(breaks, texts.offsets[i]):np.searchsorted(breaks, texts.offsets[i + 1])]
        cuts = np.unique(np.concatenate([[a], np.searchsorted(texts.start[a:b], own) + a, [b]]))
        lines = triples.hash(cuts[:-1], cuts[1:])
        w = hashes[a:b]
        three = triples.hash(np.arange(a, max(a, b - 2)), np.arange(a, max(a, b - 2)) + 3)
        out[i, SURFACE:] = (np.log1p((b - a) / len(lines)), 1 - _kinds(lines) / len(lines), _kinds(w) / (b - a) ** 0.8,
                      (w[1:] == w[:-1]).sum() / (b - a), 1 - _kinds(three) / max(len(three), 1),
                      (texts.end[a:b] - texts.start[a:b] <= 3).sum() / (b - a))
    return out


def word_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every word and its starts, and the text that each belongs to."""
    owner = np.repeat(np.arange(len(texts.first) - 1), np.diff(texts.first))
    parts, owners = [texts.words()], [owner]
    for k, length in enumerate(PREFIXES):
        long = texts.end - texts.start >= length
        start = texts.start[long]
        parts.append(texts.bytes.hash(start, start + length) + np.uint64(k + 1))
        owners.append(owner[long])
    return np.concatenate(parts), np.concatenate(owners)


def found_features(texts: Texts, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the sorted hashes ``known`` each text has: positions in it and texts, once each."""
    hashes, owner = word_features(texts)
    likely = np.zeros(1 << 16, dtype=bool)
    likely[known & np.uint64(0xFFFF)] = True
    sieve = likely[hashes & np.uint64(0xFFFF)]
    hashes, owner = hashes[sieve], owner[sieve]
    at = np.searchsorted(known, hashes)
    hit = known[np.minimum(at, len(known) - 1)] == hashes if len(known) else np.zeros(0, dtype=bool)
    both = np.unique(owner[hit] * max(1, len(known)) + at[hit])
    return both % max(1, len(known)), both // max(1, len(known))


def telling_features(rows: DataFrame, least_docs: int = 5, least_odds: float = 2.0, most: int = 20_000
                     ) -> tuple[np.ndarray, np.ndarray]:
    """Features found far more often in texts with ``marked`` true: sorted hashes and log odds.

    ``rows`` has ``text`` and ``marked``. Each feature's document counts are summed by
    Spark; at most ``most`` features come back, the most frequent ones first.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marked = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for row, texts in in_blocks(batch.column(0), lower=True):
                hashes, owner = word_features(texts)
                kinds, which = np.unique(hashes, return_inverse=True)
                both = np.unique(which * len(texts.first) + owner)
                which, owner = both // len(texts.first), both % len(texts.first)
                yes = np.bincount(which, weights=marked[row + owner], minlength=len(kinds)).astype(np.int64)
                all_ = np.bincount(which, minlength=len(kinds))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(kinds.view(np.int64)), pa.array(yes), pa.array(all_ - yes)], names=["f", "yes", "no"])

    sizes = {bool(r["marked"]): r["count"] for r in rows.groupBy("marked").count().collect()}
    odds = F.log((F.col("yes") + 0.5) / (sizes.get(True, 0) + 1)) - F.log((F.col("no") + 0.5) / (sizes.get(False, 0) + 1))
    top = (rows.select("text", "marked").mapInArrow(count, "f long, yes long, no long")
           .groupBy("f").agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
           .where(F.col("yes") >= least_docs).withColumn("odds", odds).where(F.col("odds") >= least_odds)
           .orderBy(F.desc("yes"), "f").limit(most).select("f", "odds").collect())
    keys = np.array([r["f"] for r in top], dtype=np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], np.array([r["odds"] for r in top])[order]


