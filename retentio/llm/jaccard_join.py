"""Links documents whose sets of word shingles are alike, and names each linked group.

Sets are searched in two steps. Hashes of neighbouring shingles bring sets that could be
alike into one neighbourhood; each neighbourhood is then joined exactly with an inverted
index whose lists are cut into blocks by position, so that whole blocks are skipped, and
with answers derived from those of a very similar set that was searched before.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.tables import components, in_groups, written
from retentio.llm.textbytes import Runs, Texts, in_blocks, mixed, ranges

MISS = 1e-12  #: chance that two sets at the least similarity share no run of three shingles
TASK_SHINGLES = 4_000_000  #: shingles that one task joins; larger neighbourhoods are split


def shingle_sets(texts: Texts, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``width`` words, as sorted hashes.

    A text with fewer words has its whole sequence as its one shingle; one without words
    has none.
    """
    words = np.diff(texts.first)
    counts = np.where(words > 0, np.maximum(words - width + 1, 1), 0)
    start, owner = ranges(texts.first[:-1], counts)
    hashes = Runs(texts.words()).hash(start, np.minimum(start + width, texts.first[1:][owner]))
    for part in np.split(hashes, np.cumsum(counts)[:-1]):
        part = np.sort(part)
        keep = np.ones(len(part), dtype=bool)
        keep[1:] = part[1:] != part[:-1]
        yield part[keep]


def prefix_length(size: int, percent: int) -> int:
    """Elements of a set of which a similar set must hold at least one."""
    return size - (percent * size + 99) // 100 + 1


def runs_needed(percent: int) -> int:
    """First elements of two similar sets that hold a common run of three but for ``MISS``."""
    p = percent / 100
    ends, steps = [1.0, 0.0, 0.0], 0  # chances of no run yet, by the common elements at the end
    while sum(ends) > MISS:
        ends, steps = [(1 - p) * sum(ends), p * ends[0], p * ends[1]], steps + 1
    return steps


def search_keys(elements: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which any two sets that are alike share one.

    A large set has its runs of three neighbours in hash order, which sets that only share
    a passage rarely have in common. Small sets have too few runs, and use their prefix.
    """
    least, keys = runs_needed(percent) + 2, []
    if len(elements) * percent < least * 100:
        keys.append(elements[:prefix_length(len(elements), percent)])
    if len(elements) >= least:
        e = elements[:least]
        keys.append(mixed(mixed(mixed(e[:-2]) + e[1:-1]) + e[2:]))
    return np.concatenate(keys) if len(elements) else elements


def _describe(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in in_blocks(batch.column(1), lower=True):
                sets = list(shingle_sets(texts, width))
                keys = [search_keys(s, percent) for s in sets]
                ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
                marks = [[int(mixed(s + np.uint64(k)).sum().astype(np.int64)) for s in sets] for k in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                     *(pa.array(m, pa.int64()) for m in marks),
                     pa.ListArray.from_arrays(ends, pa.array(np.concatenate(keys).view(np.int64)))],
                    names=["id", "n_shingles", "mark", "mark2", "keys"])
    return run


def _elements(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in in_blocks(batch.column("text"), lower=True):
                sets = [s.tobytes() for s in shingle_sets(texts, width)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(row, len(sets)) for c in ("hood", "low", "high", "id")),
                     pa.array(sets, pa.binary())], names=["hood", "low", "high", "id", "elements"])
    return run


def similar_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets which are alike, directly or over others: pairs of positions.

    Sets come in order of size. The index lists of a shingle hold the sets before, in
    blocks by the shingle's position in them: of a block, only sets large enough to still
    reach the overlap after that position are read. Every set keeps its distance to a
    pivot; by the triangle inequality the pivot's answer settles most of those near it,
    and sets that are linked already are not compared again.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sizes, starts = sizes[order], np.cumsum(sizes[order]) - sizes[order]
    _, flat, counts = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True, return_counts=True)
    place = np.empty(len(counts), dtype=np.int64)
    place[np.argsort(counts, kind="stable")] = np.arange(len(counts))  # the rarest shingles first
    flat, shared = place[flat], np.sort(counts) > 1
    far = 1 - percent / 100
    part = percent / (100 + percent)
    group, members = np.arange(len(sets)), {i: [i] for i in range(len(sets))}
    pivot, off = np.arange(len(sets)), np.zeros(len(sets))
    held = np.zeros(len(counts), dtype=bool)
    lists: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
    links = []

    def compare(x: int, others: np.ndarray) -> np.ndarray:
        """Distances of ``x``, whose shingles are marked in ``held``; links those near enough."""
        at, owner = ranges(starts[others], sizes[others])
        common = np.bincount(owner, weights=held[flat[at]], minlength=len(others)).astype(np.int64)
        union = sizes[x] + sizes[others] - common
        for y in others[100 * common >= percent * union]:
            link(x, int(y))
        return 1 - common / union

    def link(x: int, y: int) -> None:
        a, b = group[x], group[y]
        if a != b:
            links.append((int(order[x]), int(order[y])))
            a, b = (a, b) if len(members[a]) >= len(members[b]) else (b, a)
            group[members[b]] = a
            members[a] += members.pop(b)

    for x in range(len(sets)):
        n = int(sizes[x])
        own = np.sort(flat[starts[x]:starts[x] + n])
        found = []
        prefix = own[:prefix_length(n, percent)]
        for at in np.flatnonzero(shared[prefix]):
            blocks = lists[int(prefix[at])]
            for position, block in blocks.items():
                least = (position + part * n) / (1 - part) - 1e-6
                if least <= n and n - at >= part * (n + least) - 1e-6:
                    block_sizes = sizes[block[0]:block[-1] + 1]
                    first = block[0] + int(np.searchsorted(block_sizes, least))
                    found.append([y for y in block if y >= first] if first > block[0] else block)
            blocks[int(at)].append(x)
        if not found:
            continue
        others = np.unique(np.concatenate(found).astype(np.int64))
        others = others[sizes[others] * 100 >= percent * n]
        if not len(others):
            continue
        held[own] = True
        pivots, which = np.unique(pivot[others], return_inverse=True)
        away = compare(x, pivots)
        near = int(np.argmin(away))
        if away[near] <= 2 * far:
            pivot[x], off[x] = pivots[near], away[near]
        low, high = np.abs(away[which] - off[others]), away[which] + off[others]
        for y in others[high <= far - 1e-9]:
            link(x, int(y))
        open_ = others[(low <= far + 1e-9) & (high > far - 1e-9) & (pivot[others] != others)]
        open_ = open_[group[open_] != group[x]]
        if len(open_):
            compare(x, open_)
        held[own] = False
    return links


def _link(percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["id"].to_numpy()
        links = similar_sets([np.frombuffer(e, dtype=np.uint64) for e in rows["elements"]], percent)
        return pd.DataFrame({"a": [ids[a] for a, _ in links], "b": [ids[b] for _, b in links]}, dtype="int64")
    return run


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      width: int = 5, percent: int = 80) -> DataFrame:
    """Rows ``(id_col, n_shingles, component_id)``, one for each document.

    A document's set holds its distinct runs of ``width`` words, A to Z in lower case. Two
    documents link when their common shingles are at least ``percent`` per cent of all
    they have; ``component_id`` is the smallest id that links reach, the document's own if
    none do. Null and empty texts, and texts of white space alone, have empty sets and
    link with nothing. A null id keeps its row and has a null component. Other columns
    are not read. An empty table gives an empty result.

    Equal sets are searched once, under their smallest id. A neighbourhood too large for
    one task is cut into blocks and every two blocks are joined by a task, so memory is
    bounded and no link is lost.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sets = written(docs.mapInArrow(
        _describe(width, percent), "id long, n_shingles long, mark long, mark2 long, keys array<long>"))
    marks = ["n_shingles", "mark", "mark2"]
    classes = written(sets.where("n_shingles > 0 and id is not null").groupBy(marks).agg(F.min("id").alias("first")))
    keys = sets.join(classes.select(F.col("first").alias("id")), "id", "left_semi").select(
        "id", F.explode("keys").alias("key"))
    heads = keys.groupBy("key").agg(F.min("id").alias("head"), F.max("id").alias("last")).where("head < last")
    hoods = components(keys.join(heads.select("key", "head"), "key").select(
        F.col("id").alias("a"), F.col("head").alias("b")))

    sized = hoods.withColumnRenamed("node", "id").join(sets.select("id", "n_shingles"), "id")
    blocks = sized.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / F.lit(TASK_SHINGLES)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    placed = (sized.join(blocks, "component")
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("id", F.col("component").alias("hood"), F.least(own, "other").alias("low"),
                      F.greatest(own, "other").alias("high")))
    task = ["hood", "low", "high"]
    links = (docs.join(placed, "id").select(*task, "id", "text")
             .mapInArrow(_elements(width), "hood long, low int, high int, id long, elements binary")
             .repartition(*task).sortWithinPartitions(*task)
             .mapInPandas(in_groups(task, _link(percent)), "a long, b long"))
    groups = components(links).select(F.col("node").alias("first"), "component")
    classes = classes.join(groups, "first", "left").select(
        *marks, F.coalesce("component", "first").alias("component_id"))
    return sets.select("id", *marks).join(classes, marks, "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
