"""Finds credentials in texts: by fixed patterns, and by a network that learned from what these find.

Every run of letters, digits and ``+/_.=-`` that could be a credential is a candidate. A
convolutional network reads its characters and those around it. It is trained on the
candidates that the patterns confirm against all others, half of the time without their
surroundings, so that it also knows credentials that nothing announces. No candidate is
judged by a network that was trained on it; findings left out of the training calibrate
the scores and set how sure the network must be.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.llm.tables import tree_summed, written

#: Kind, pattern, the group whose length counts, and how long it must be. Only ASCII letters match in either case.
PATTERNS = [
    ("assign", re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]{12,}"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
]
LEARNED = "learned"
KINDS = [*(kind for kind, *_ in PATTERNS), LEARNED]
_CANDIDATE, _DIGIT, _LETTER = re.compile(r"[A-Za-z0-9+/_.=-]{8,}"), re.compile(r"[0-9]"), re.compile(r"[A-Za-z]")

BEFORE, AFTER = 32, 16  #: characters around a candidate that the network reads
WIDTH, FILTERS, CODES = 5, 24, 1 + 3 * 129
PIECE = 128  #: characters read at a time, so that a very long candidate needs no more memory
PART_CHARS = 1 << 20  #: characters of candidates and of what stands around them that one task trains on
RECALL = 0.95  #: share of confirmed candidates that the network must find again

_SPAN = "struct<kind:string, start:int, end:int>"
_CONTEXT = "struct<start:int, end:int, context:string, at:int, confirmed:boolean>"


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """What the patterns find, by start and then in the order of the patterns."""
    found = [(m.start(), k, m.end()) for k, (_, pattern, group, least) in enumerate(PATTERNS)
             for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return [(PATTERNS[k][0], start, end) for start, k, end in sorted(found)]


def candidates(text: str, spans: list[tuple[str, int, int]]) -> Iterator[dict]:
    """Runs of at least eight characters with a letter and a digit, and what stands around them."""
    for m in _CANDIDATE.finditer(text):
        if _DIGIT.search(m[0]) and _LETTER.search(m[0]):
            begin = max(0, m.start() - BEFORE)
            yield {"start": m.start(), "end": m.end(), "context": text[begin:m.end() + AFTER], "at": m.start() - begin,
                   "confirmed": any(a < m.end() and m.start() < b for _, a, b in spans)}


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, runs = [], []
        for value in batch.column(1):
            text = value.as_py() or ""
            found = pattern_spans(text)
            spans.append([dict(zip(("kind", "start", "end"), s, strict=True)) for s in found])
            runs.append(list(candidates(text, found)))
        span = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
        run = pa.struct({"start": pa.int32(), "end": pa.int32(), "context": pa.string(), "at": pa.int32(), "confirmed": pa.bool_()})
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(spans, pa.list_(span)), pa.array(runs, pa.list_(run))], names=["id", "spans", "candidates"])


def _codes(context: str, at: int, size: int) -> np.ndarray:
    """A code for each character, which also tells whether it stands before, in or after the candidate."""
    chars = np.minimum(np.frombuffer(context.encode("utf-32-le"), dtype=np.uint32), 128).astype(np.int64)
    place = np.arange(len(chars))
    return 1 + chars + 129 * ((place >= at).astype(np.int64) + (place >= at + size))


def _bare(codes: np.ndarray) -> np.ndarray:
    """The codes without those around the candidate."""
    return np.where((codes >= 130) & (codes < 259), codes, 0)


def _pieces(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The rows cut into pieces of ``PIECE`` codes that hold every ``WIDTH`` neighbours, and each row's first piece."""
    step = PIECE - WIDTH + 1
    counts = np.array([max(1, -(-(len(r) - WIDTH + 1) // step)) for r in rows])
    first = np.cumsum(counts) - counts
    out = np.zeros((int(counts.sum()), PIECE), dtype=np.int64)
    for row, at, n in zip(rows, first, counts, strict=True):
        for k in range(n):
            part = row[k * step:k * step + PIECE]
            out[at + k, :len(part)] = part
    return out, first


@dataclass
class Network:
    """Filters over the characters, the highest answer of each, and a weighted sum of these."""

    filters: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)
    least: float = 0.5

    def answers(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's highest answer in each piece, and where it was given."""
        steps = PIECE - WIDTH + 1
        heard = self.offsets + sum(self.filters[k][pieces[:, k:k + steps]] for k in range(WIDTH))
        where = heard.argmax(axis=1)
        return np.take_along_axis(heard, where[:, None], axis=1)[:, 0], where

    def scores(self, rows: list[np.ndarray]) -> np.ndarray:
        """Scores of candidates; what stands around one can raise its score, never lower it."""
        return np.maximum(self._read(rows), self._read([_bare(r) for r in rows])) if rows else np.zeros(0)

    def _read(self, rows: list[np.ndarray]) -> np.ndarray:
        pieces, first = _pieces(rows)
        high = np.concatenate([self.answers(pieces[k:k + 256])[0] for k in range(0, len(pieces), 256)])
        return np.maximum(np.maximum.reduceat(high, first), 0) @ self.weights[:-1] + self.weights[-1]

    def chances(self, rows: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale[0] * self.scores(rows) + self.scale[1], -30, 30)))


def _parts(flat: np.ndarray) -> list[np.ndarray]:
    """Views of a network's numbers: its filters, offsets and weights."""
    return [flat[:-2 * FILTERS - 1].reshape(WIDTH, CODES, FILTERS), flat[-2 * FILTERS - 1:-FILTERS - 1], flat[-FILTERS - 1:]]


def _untrained(seed: int) -> np.ndarray:
    """The numbers of a new network, and the mean of their slopes and of these squared, in a row each."""
    rng, state = np.random.default_rng(seed), np.zeros((3, WIDTH * CODES * FILTERS + 2 * FILTERS + 1))
    filters, _, weights = _parts(state[0])
    filters[:], weights[:-1] = rng.normal(0, 0.1, filters.shape), rng.normal(0, 0.3, FILTERS)
    return state


def _after_epoch(state: np.ndarray, rows: list[np.ndarray], y: np.ndarray, share: float, epoch: int, seed: int) -> np.ndarray:
    """The ``state`` of a network after it read ``rows`` once, half of them without what stands around the candidate.

    ``share`` of all candidates are confirmed; both sorts weigh the same. Of a row longer than
    a piece, each epoch reads another piece.
    """
    rng, state = np.random.default_rng([seed, epoch]), state.copy()
    parts, first, second = map(_parts, state)
    weight, batches = np.where(y == 1, 0.5 / share, 0.5 / (1 - share)), len(rows) // 64 + 1
    for step, pick in enumerate(np.array_split(rng.permutation(len(rows)), batches), start=1 + epoch * batches):
        begin = [int(rng.integers(0, max(1, len(rows[i]) - PIECE + 1))) for i in pick]
        codes, _ = _pieces([(_bare(rows[i]) if rng.random() < 0.5 else rows[i])[b:b + PIECE] for i, b in zip(pick, begin, strict=True)])
        high, where = Network(*parts).answers(codes)
        high = np.maximum(high, 0)
        miss = weight[pick] * (1 / (1 + np.exp(-np.clip(high @ parts[2][:-1] + parts[2][-1], -30, 30))) - y[pick]) / len(pick)
        back = miss[:, None] * parts[2][:-1] * (high > 0)
        slopes = [np.zeros_like(parts[0]), back.sum(axis=0), np.append(miss @ high, miss.sum())]
        for k in range(WIDTH):
            np.add.at(slopes[0][k], (np.take_along_axis(codes, where + k, axis=1), np.arange(FILTERS)), back)
        for p, s, a, b in zip(parts, slopes, first, second, strict=True):
            a += 0.1 * (s - a)
            b += 0.001 * (s * s - b)
            p -= 0.01 * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.999 ** step)) + 1e-8)
    return state


def _calibrated(scores: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn scores, each met ``n`` times, into log odds; the offsets to 0 and 1 keep both finite."""
    yes, no = n @ y, n @ (1 - y)
    goal, x, at = np.where(y == 1, (yes + 1) / (yes + 2), 1 / (no + 2)), np.stack([scores, np.ones(len(y))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        at += np.linalg.solve((x * (n * p * (1 - p) + 1e-6)[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (n * (goal - p)))
    return float(at[0]), float(at[1])


def _half(value: str) -> int:
    """Which network judges a candidate: the one that was trained without it and all its copies."""
    return zlib.crc32(value.encode()) % 2


def _dealt(found: DataFrame) -> tuple[DataFrame, dict[tuple[int, bool], int]]:
    """All candidates of ``found``, dealt into lists that a task can hold, and how many there are by half and sort.

    Rows ``(half, part, candidates)``; a part has about ``PART_CHARS`` characters.
    """
    rows = found.select("id", F.explode("candidates").alias("c")).select("id", "c.*", F.expr("c.end - c.start").alias("size"))
    rows = rows.withColumn("half", (F.crc32(F.substring("context", F.col("at") + 1, F.col("size"))) % 2).cast("int"))
    sums = rows.groupBy("half", "confirmed").agg(F.count("*").alias("n"), F.sum(F.length("context")).alias("chars")).collect()
    parts = 1 + sum(r["chars"] for r in sums) // (2 * PART_CHARS)
    lists = (rows.withColumn("part", F.pmod(F.xxhash64("id", "start", "context"), F.lit(parts))).repartition(2 * parts, "half", "part")
             .groupBy("half", "part").agg(F.sort_array(F.collect_list(F.struct("context", "at", "size", "confirmed"))).alias("candidates")))
    return written(lists), {(r["half"], r["confirmed"]): r["n"] for r in sums}


def _read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, list[np.ndarray], np.ndarray]]:
    """Half and number of each part, with the codes of its candidates and whether they are confirmed."""
    for batch in batches:
        for half, part, rows in zip(*batch.columns, strict=True):
            rows = rows.as_py()
            yield half.as_py(), part.as_py(), [_codes(r["context"], r["at"], r["size"]) for r in rows], np.array([r["confirmed"] for r in rows], dtype=float)


def held_scores(parts: DataFrame, networks: list[Network]) -> DataFrame:
    """Rows ``(half, score, confirmed, n)``: how often the networks give each score, rounded down to hundredths.

    Each candidate is judged by the network that was trained without it, confirmed ones
    without what announces them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for half, _, rows, y in _read_parts(batches):
            scores = networks[half].scores([_bare(r) if c else r for r, c in zip(rows, y, strict=True)])
            (score, confirmed), n = np.unique([np.floor(np.clip(scores, -300, 300) * 100), y], axis=1, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (np.full(len(n), half, dtype=np.int32), score / 100, confirmed, n)],
                                             names=["half", "score", "confirmed", "n"])

    return parts.mapInArrow(run, "half int, score double, confirmed double, n long").groupBy("half", "score", "confirmed").agg(F.sum("n").alias("n"))


def train(found: DataFrame, epochs: int = 12, seed: int = 5) -> list[Network] | None:
    """Fits two networks on all candidates of ``found``, a result of ``pattern_findings``.

    Each is trained on one half of the candidates and calibrated on the other, which it
    judges later. In an epoch every part of the candidates trains a copy of the network, and
    the next epoch starts from the mean of these copies. To report a candidate, a network must
    be as sure as it is of the surest ``RECALL`` of the confirmed ones, read without what
    announces them, and at least half sure. None if one half has fewer than ten confirmed
    candidates, or fewer than ten others.
    """
    parts, counts = _dealt(found)
    if min(counts.get((half, confirmed), 0) for half in (0, 1) for confirmed in (False, True)) < 10:
        return None
    share = [counts[half, True] / (counts[half, True] + counts[half, False]) for half in (0, 1)]
    states = np.stack([_untrained(seed)] * 2)

    def epoch_of(epoch: int, states: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for half, part, rows, y in _read_parts(batches):
                total = np.zeros((2, states[0].size + 1))
                total[1 - half] = len(rows) * np.append(_after_epoch(states[1 - half], rows, y, share[half], epoch, seed + part), 1)
                yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])
        return run

    for epoch in range(epochs):
        total = tree_summed(parts.mapInArrow(epoch_of(epoch, states), "total binary"), np.zeros((2, states[0].size + 1)))
        states = (total[:, :-1] / total[:, -1:]).reshape(states.shape)
    networks = [Network(*_parts(state[0])) for state in states]
    held = held_scores(parts, networks).toPandas().sort_values(["score", "confirmed"])
    for half, net in enumerate(networks):
        score, y, n = held.loc[held["half"] == half, ["score", "confirmed", "n"]].to_numpy(dtype=float).T
        net.scale = _calibrated(score, y, n)
        sure = 1 / (1 + np.exp(-np.clip(net.scale[0] * score[y == 1] + net.scale[1], -30, 30)))
        order = np.argsort(-sure)
        found_again = np.cumsum(n[y == 1][order])
        net.least = max(0.5, float(sure[order][np.searchsorted(found_again, np.ceil(RECALL * found_again[-1]))]))
    return networks


def pattern_findings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows ``(id, spans, candidates)``: what the patterns find in each whole text, and what else could be a credential."""
    kind = docs.schema[id_col].dataType.simpleString()
    return written(docs.select(id_col, text_col).mapInArrow(
        _find, f"id {kind}, spans array<{_SPAN}>, candidates array<{_CONTEXT}>"))


def scanned(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows ``(id_col, spans)``, one for each document: all credentials found in it.

    A span has its ``kind``, and ``start`` and ``end`` in characters, the end exclusive;
    spans come by start and then in the order of ``KINDS``. Those of the kind ``learned``
    are candidates that overlap no other span and of which the networks are sure enough.
    Null and empty texts have no spans. Repeated rows and null ids are scanned like all
    others, and other columns are not read.
    """
    found = pattern_findings(docs, id_col, text_col)
    networks = train(found)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column("spans").to_pylist()
            open_ = [(i, c) for i, row in enumerate(batch.column("candidates").to_pylist()) for c in row if not c["confirmed"]]
            for half, net in enumerate(networks or []):
                own = [(i, c) for i, c in open_ if _half(c["context"][c["at"]:c["at"] + c["end"] - c["start"]]) == half]
                chances = net.chances([_codes(c["context"], c["at"], c["end"] - c["start"]) for _, c in own])
                for (i, c), chance in zip(own, chances, strict=True):
                    if chance >= net.least:
                        spans[i].append({"kind": LEARNED, "start": c["start"], "end": c["end"]})
            spans = [sorted(row, key=lambda s: (s["start"], KINDS.index(s["kind"]))) for row in spans]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(spans, batch.column("spans").type)], names=[id_col, "spans"])

    return found.mapInArrow(add, f"`{id_col}` {found.schema['id'].dataType.simpleString()}, spans array<{_SPAN}>")


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
