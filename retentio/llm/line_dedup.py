"""Removes lines that repeat, or nearly repeat, an earlier line of the corpus.

Two lines are nearly equal if their edit distance in words is at most a fifth of the longer
one's words. Where that is one edit, both lines have a variant in common, the line itself or
what is left without one word, and these variants are the keys of a join. Longer lines have
too many variants of several deletions. But an edit breaks at most two of a line's word
pairs. So if all word pairs of the corpus have one order, two near lines share one of the
first pairs that no edits within the bound could all break. The order puts rare words
first, which keeps unlike lines apart; any order finds all near lines.

Each key carries one bit for every word class that the line has an odd number of times. An
edit changes at most two of these bits, which rules out most unlike lines. Long lines need
more bits for that; only lines that share a key get them. The edit distance of the lines
that remain is then computed. Until then a line is known by its hash, and its words are
read from the texts whenever a step needs them, so no step moves or keeps all lines.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentio.llm.tables import shuffles_freed, tables_freed, written
from retentio.llm.textbytes import Runs, Texts, in_blocks, mixed, ranges

NEAR = 5  #: one word in so many may differ between near lines
ONE_EDIT = 2 * NEAR - 1  #: words up to which a line may differ in one word only
KINDS = 1 << 18  #: counts of words and of word pairs are kept by hash, in so many classes each
WIDE = 4  #: words of 64 bits that tell candidates apart before their distance is computed
PART_KEYS = 1 << 20  #: keys that are sorted at once
FEW = 256  #: lines of one key that are all compared by the bits in their keys
#: A key of a line, with the line's hash ``n``, how many words it has, and their bits.
MEMBER = np.dtype([("key", np.uint32), ("n", np.int64), ("words", np.uint32), ("odd", np.uint64)])


def _lines(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each line: its text, its number there, and where its words start and end."""
    breaks = np.flatnonzero(texts.data == 10)
    n = len(texts.first) - 1
    starts = np.sort(np.concatenate([texts.offsets[:-1], breaks + 1]), kind="stable")
    count = np.searchsorted(breaks, texts.offsets[1:]) - np.searchsorted(breaks, texts.offsets[:-1]) + 1
    number, owner = ranges(np.zeros(n, dtype=np.int64), count)
    first = np.searchsorted(texts.start, starts)
    last = np.append(first[1:], texts.first[-1])
    return owner, number, first, last


def _word_lines(column: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Blocks of lines that hold a word: row and number of each, all their words, and where its own start and end."""
    for row, texts in in_blocks(column):
        owner, number, first, last = _lines(texts)
        keep = last > first
        if keep.any():
            yield owner[keep] + row, number[keep], texts.words(), first[keep], last[keep]


def _hashes(words: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    return Runs(words).hash(first, last).view(np.int64)


def _line_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows for lines that hold a word: id, number and hash."""
    for batch in batches:
        for row, number, words, first, last in _word_lines(batch.column(1)):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(number.astype(np.int32)), pa.array(_hashes(words, first, last))],
                names=["id", "line", "hash"])


def _line_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of lines, how many words they have, and bits as in the keys, but ``64 * WIDE`` of them."""
    for batch in batches:
        for _, _, words, first, last in _word_lines(batch.column(0)):
            hashes, at = np.unique(_hashes(words, first, last), return_index=True)
            kind = words >> np.uint64(20)
            bit, place = np.uint64(1) << kind % np.uint64(64), kind // np.uint64(64) % np.uint64(WIDE)
            bits = [np.bitwise_xor.reduceat(np.where(place == k, bit, np.uint64(0)), first)[at].view(np.int64) for k in range(WIDE)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (hashes, (last - first)[at].astype(np.int32), *bits)],
                names=["n", "words", *(f"bits{k}" for k in range(WIDE))])


def _pairs(words: np.ndarray) -> np.ndarray:
    """A hash of each word with the one after it."""
    return mixed(mixed(words[:-1]) + words[1:])


def _kinds(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(KINDS)).astype(np.int64)


def _count_kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2 * KINDS, dtype=np.int64)
    for batch in batches:
        for _, _, words, first, last in _word_lines(batch.column(0)):
            # Pairs over the end of a line don't count.
            inside = np.ones(len(words), dtype=bool)
            inside[last - 1] = False
            counts[:KINDS] += np.bincount(_kinds(words), minlength=KINDS)
            counts[KINDS:] += np.bincount(_kinds(_pairs(words)[inside[:-1]]), minlength=KINDS)
    kinds = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(counts[kinds])], names=["kind", "n"])


def _counts(texts: DataFrame) -> np.ndarray:
    """How often each class of words, and then of word pairs, comes in all lines."""
    rows = texts.select("text").mapInArrow(_count_kinds, "kind long, n long").groupBy("kind").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(2 * KINDS, dtype=np.int64)
    counts[rows["kind"].to_numpy(dtype=np.int64)] = rows["n"]
    return counts


def _variants(words: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each short line and of what is left of it without one word, and the line of each."""
    use = np.flatnonzero((last - first >= NEAR - 1) & (last - first <= ONE_EDIT))
    at, owner = ranges(first[use], last[use] - first[use])
    # Of equal neighbours, each leaves the same behind.
    new = (at == first[use][owner]) | (words[at] != words[at - 1])
    at, owner = at[new], owner[new]
    runs, line = Runs(words), use[owner]
    return np.concatenate([runs.hash(first[use], last[use]), runs.hash_without(first[line], last[line], at)]), np.concatenate([use, line])


def _rare_pairs(weights: np.ndarray, words: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first word pairs of each longer line, of which any near line shares one, and the line of each."""
    use = np.flatnonzero(last - first >= ONE_EDIT - 1)
    size = last[use] - first[use]
    at, line = ranges(first[use], size - 1)
    pair, weight = _pairs(words)[at], weights[_kinds(words)].astype(np.uint64)
    # Common pairs of rare words, as in names and set phrases, come late too.
    weight = weight[at] + weight[at + 1] + np.uint64(2) * weights[KINDS + _kinds(pair)]
    # A pair is known by its weight and 33 bits; with the line before them, one sort orders all.
    pair = pair >> np.uint64(31) | np.minimum(weight, np.uint64(2047)) << np.uint64(33)
    order = np.argsort(line.astype(np.uint64) << np.uint64(44) | pair)
    rank = np.empty(len(at), dtype=np.int64)
    rank[order] = np.arange(len(at)) - (np.cumsum(size - 1) - (size - 1))[line[order]]
    # Near lines differ in at most a fourth of the shorter one's words. An edit breaks two neighbouring pairs.
    edits = size // (NEAR - 1)
    low, high, place = edits + 1, np.minimum(2 * edits + 1, size - 1), np.arange(len(at))
    begins = np.ones(len(at), dtype=bool)
    begins[1:] = line[1:] != line[:-1]
    while (low < high).any():
        middle = (low + high) // 2
        taken = rank < middle[line]
        opens = taken & begins
        opens[1:] |= taken[1:] & ~taken[:-1]
        run = np.maximum.accumulate(np.where(opens, place, 0))
        needed = np.bincount(line[taken & ((place - run) % 2 == 0)], minlength=len(use))
        enough = needed > edits
        low, high = np.where(enough, low, middle + 1), np.where(enough, middle, high)
    taken = rank < high[line]
    again = (pair[order[1:]] == pair[order[:-1]]) & (line[order[1:]] == line[order[:-1]])
    taken[order[1:][again]] = False
    return pair[taken], use[line[taken]]


def _packed_keys(weights: np.ndarray, parts: int):
    """The keys of each line, of which any near line shares one: a row ``(part, members)`` for many ``MEMBER`` records."""
    def packed(blocks: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        part, members = (np.concatenate(c) for c in zip(*blocks, strict=True))
        order = np.argsort(part, kind="stable")
        part, members = part[order], members[order]
        at = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        return pa.RecordBatch.from_arrays(
            [pa.array(part[at].astype(np.int32)), pa.array([m.tobytes() for m in np.split(members, at[1:])], pa.binary())],
            names=["part", "members"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, held = [], 0
        for batch in batches:
            for _, _, words, first, last in _word_lines(batch.column(0)):
                hashes = _hashes(words, first, last)
                odd = np.bitwise_xor.reduceat(np.uint64(1) << (words >> np.uint64(40)) % np.uint64(64), first)
                # Copies of a line have the same keys.
                once = np.sort(np.unique(hashes, return_index=True)[1])
                keys, lines = (np.concatenate(c) for c in zip(
                    _variants(words, first[once], last[once]), _rare_pairs(weights, words, first[once], last[once]), strict=True))
                keys, lines = mixed(keys), once[lines]
                members = np.empty(len(keys), dtype=MEMBER)
                members["key"], members["n"] = keys.astype(np.uint32), hashes[lines]
                members["words"], members["odd"] = (last - first)[lines], odd[lines]
                if len(members):
                    blocks.append(((keys >> np.uint64(32)) % np.uint64(parts), members))
                    held += len(members)
                if held >= PART_KEYS:
                    yield packed(blocks)
                    blocks, held = [], 0
        if blocks:
            yield packed(blocks)
    return run


def _alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether lines could be near, by their lengths and the bits of their words."""
    most = np.maximum(a["words"], b["words"]).astype(np.int64) // NEAR
    apart = np.abs(a["words"].astype(np.int64) - b["words"])
    return (a["n"] != b["n"]) & (apart <= most) & (np.bitwise_count(a["odd"] ^ b["odd"]) <= 2 * most)


def _with_partner(members: np.ndarray, rank: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether each line could be near another one of its key; of keys with over ``FEW`` lines, all could."""
    found, n, words = size > FEW, members["n"], members["words"].astype(np.int64)
    odd, left = members["odd"], np.flatnonzero((size > 1) & (size <= FEW))
    left, step = left[rank[left] + 1 < size[left]], 1
    while len(left):
        other = left + step
        most = np.maximum(words[left], words[other]) // NEAR
        near = (n[left] != n[other]) & (np.abs(words[left] - words[other]) <= most) & (np.bitwise_count(odd[left] ^ odd[other]) <= 2 * most)
        found[left[near]] = found[other[near]] = True
        step += 1
        left = left[rank[left] + step < size[left]]
    return found


def _shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines that share a key with a line met before, beside the first line met with that key.

    Where all lines of a part fit in memory, only those that could be near another one of their
    key come out. Else no more than two lines of a key are held, however many share it.
    """
    def merged(held: np.ndarray, told: np.ndarray, blocks: list[np.ndarray], whole: bool = False
               ) -> tuple[np.ndarray, np.ndarray, pa.RecordBatch]:
        new = np.concatenate(blocks)
        # Copies of a line come from many texts; one of them is enough.
        each = new["key"].astype(np.uint64) << np.uint64(32) | new["n"].astype(np.uint64) >> np.uint64(32)
        order = np.argsort(each)
        again = (each[order[1:]] == each[order[:-1]]) & (new["n"][order[1:]] == new["n"][order[:-1]])
        members = np.concatenate([held, np.delete(new, order[1:][again])])
        told = np.concatenate([told, np.zeros(len(members) - len(held), dtype=bool)])
        order = np.argsort(members["key"], kind="stable")
        members, told = members[order], told[order]
        if whole:
            heads = np.flatnonzero(np.append(True, members["key"][1:] != members["key"][:-1]))
            size = np.diff(np.append(heads, len(members)))
            rank, group = ranges(np.zeros(len(heads), dtype=np.int64), size)
            found = _with_partner(members, rank, size[group])
            members, told = members[found], told[found]
            if not len(members):
                return members, told, pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 3, names=["key", "n", "b_n"])
        heads = np.flatnonzero(np.append(True, members["key"][1:] != members["key"][:-1]))
        size = np.diff(np.append(heads, len(members)))
        rank, group = ranges(np.zeros(len(heads), dtype=np.int64), size)
        rest = np.flatnonzero((rank > 0) & ~told)
        head = members[heads[group[rest]]]
        out = (whole | (size[group[rest]] > 2) | _alike(members[rest], head)) & (members["n"][rest] != head["n"])
        rest, head = rest[out], head[out]
        told[rest] = True
        keep = rank < 2
        return members[keep], told[keep], pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (members["key"][rest].astype(np.int64), members["n"][rest], head["n"])], names=["key", "n", "b_n"])

    def of_part(part: int, *state) -> pa.RecordBatch:
        rows = merged(*state)[2]
        return rows.append_column("part", pa.array(np.full(len(rows), part, dtype=np.int32)))

    def rest_of(part: int, held: np.ndarray, *state) -> pa.RecordBatch:
        return of_part(part, held, *state, not len(held))

    none = np.empty(0, dtype=MEMBER), np.zeros(0, dtype=bool)
    part, held, told, blocks, waiting = None, *none, [], 0
    for batch in batches:
        for now, block in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if now != part:
                if blocks:
                    yield rest_of(part, held, told, blocks)
                part, held, told, blocks, waiting = now, *none, [], 0
            blocks.append(np.frombuffer(block.as_buffer(), dtype=MEMBER))
            waiting += len(blocks[-1])
            if waiting >= max(2 * PART_KEYS, len(held)):
                held, told, rows = merged(held, told, blocks)
                yield rows.append_column("part", pa.array(np.full(len(rows), part, dtype=np.int32)))
                blocks, waiting = [], 0
    if blocks:
        yield rest_of(part, held, told, blocks)


def _earliest_alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of lines sorted by part, key and place: each with the earliest one of its key that it could be near."""
    def found(rows: np.ndarray) -> pa.RecordBatch:
        new = np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1))
        heads = np.flatnonzero(new)
        head = heads[np.cumsum(new) - 1]
        n, words, bits = rows[:, 2], rows[:, 3], rows[:, 4:]
        left, step, pairs = np.flatnonzero(~new), 0, []
        while len(left):
            other = head[left] + step
            most = np.maximum(words[left], words[other]) // NEAR
            near = (np.abs(words[left] - words[other]) <= most) & (
                np.bitwise_count((bits[left] ^ bits[other]).view(np.uint64)).sum(axis=1, dtype=np.int64) <= 2 * most)
            pairs.append((n[left[near]], n[other[near]], most[near]))
            step += 1
            left = left[~near]
            left = left[head[left] + step < left]
        pairs = [np.unique(np.stack([np.concatenate(c) for c in zip(*pairs, strict=True)]), axis=1)] if pairs else [np.zeros((3, 0), dtype=np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in pairs[0]], names=["n", "b_n", "most"])

    blocks, waiting = [], 0
    for batch in batches:
        if not len(batch):
            continue
        blocks.append(np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns], axis=1))
        waiting += len(batch)
        if waiting >= PART_KEYS // 4 and (blocks[-1][0, :2] != blocks[-1][-1, :2]).any():
            rows = np.concatenate(blocks)
            # The last key may go on in the next batch.
            last = len(rows) - int((rows[::-1, :2] != rows[-1, :2]).any(axis=1).argmax())
            yield found(rows[:last])
            blocks, waiting = [rows[last:]], len(rows) - last
    if blocks:
        yield found(np.concatenate(blocks))


def _spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines as two strings with a character for each word, from different bits of its hash."""
    for batch in batches:
        for _, _, words, first, last in _word_lines(batch.column(0)):
            # Every word is in one of these lines, so their characters follow one another.
            ends, spelled = pa.py_buffer(np.append(first, len(words)) * 4), []
            for shift in (0, 30):
                code = ((words >> np.uint64(shift)) % np.uint64(1 << 20)).astype(np.uint32) + 0x10000
                utf8 = np.stack([0xF0 | code >> 18, *(0x80 | code >> k & 63 for k in (12, 6, 0))], axis=1).astype(np.uint8)
                spelled.append(pa.LargeStringArray.from_buffers(len(first), ends, pa.py_buffer(utf8.tobytes())).cast(pa.string()))
            yield pa.RecordBatch.from_arrays([pa.array(_hashes(words, first, last)), *spelled], names=["n", "one", "two"])


def _near_lines(texts: DataFrame, firsts: DataFrame, kept: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Hashes ``n`` of those lines of ``texts`` that an earlier one nearly equals; ``firsts`` has the place of each line."""
    counts = _counts(texts)
    weights = (4 * np.log2(1 + counts)).astype(np.uint8)
    packed = texts.select("text").mapInArrow(
        _packed_keys(weights, 1 + int(counts[:KINDS].sum() / PART_KEYS)), "part int, members binary")
    keys = kept(packed.repartition("part").sortWithinPartitions("part").mapInArrow(
        _shared_keys, "key long, n long, b_n long, part int"))
    keys = keys.select("part", "key", "n").union(keys.select("part", "key", "b_n").distinct())
    bits = [f"bits{k}" for k in range(WIDE)]
    lines = kept(texts.select("text").mapInArrow(_line_bits, "n long, words int, " + ", ".join(f"{b} long" for b in bits))
                 .dropDuplicates(["n"]).join(keys.select("n").distinct(), "n", "left_semi")
                 .join(firsts.select(F.col("hash").alias("n"), "first"), "n"))
    members = keys.join(lines, "n")

    def verified(pairs: DataFrame) -> DataFrame:
        either = pairs.select("n").union(pairs.select("b_n")).distinct()
        one = kept(texts.select("text").mapInArrow(_spelled, "n long, one string, two string")
                   .join(either, "n", "left_semi").dropDuplicates(["n"]))
        # Unlike words may share a character in one of the strings, so both must be near.
        return kept(pairs.join(one, "n").join(one.toDF("b_n", "b_one", "b_two"), "b_n").where(
            "levenshtein(one, b_one, most) >= 0 and levenshtein(two, b_two, most) >= 0").select("n").distinct())

    # Most lines with a near one are near the earliest that looks alike, which spares large groups all other pairs.
    pairs = kept(members.repartition("part").sortWithinPartitions("part", "key", "first").select("part", "key", "n", "words", *bits)
                 .mapInArrow(_earliest_alike, "n long, b_n long, most long").select("n", "b_n", F.col("most").cast("int")).distinct())
    near = verified(pairs)
    left = members.join(pairs.select("n").distinct().join(near, "n", "left_anti"), "n", "left_semi")
    left, other = (m.select("part", "key", F.struct("first", "n", "words", *bits).alias(name)) for m, name in ((left, "line"), (members, "other")))
    most = F.floor(F.greatest("line.words", "other.words") / NEAR).cast("int")
    alike = (F.col("other.first") < F.col("line.first")) & (F.abs(F.col("line.words") - F.col("other.words")) <= most) & (
        sum(F.bit_count(F.col(f"line.{b}").bitwiseXOR(F.col(f"other.{b}"))) for b in bits) <= 2 * most)
    rest = left.join(other, ["part", "key"]).where(alike).select("line.n", F.col("other.n").alias("b_n"), most.alias("most"))
    return near.union(verified(kept(rest.distinct().join(pairs, ["n", "b_n"], "left_anti"))))


def with_repeated_lines(docs: DataFrame, id_col: str, text_col: str, name: str) -> DataFrame:
    """``docs`` with a column ``name``: the numbers of the lines to remove from each text, null if there are none."""
    # Rows with one id but different texts are documents of their own.
    own = F.when(F.col(id_col).isNotNull(), F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text")))
    texts = docs.select(own.alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null")
    row = f"id {texts.schema['id'].dataType.simpleString()}, line int, hash long"
    with shuffles_freed(docs.sparkSession), tables_freed(docs.sparkSession) as kept:
        firsts = kept(texts.mapInArrow(_line_hashes, row).groupBy("hash").agg(F.min(F.struct("id", "line")).alias("first")))
        near = _near_lines(texts, firsts, kept).select(F.col("n").alias("hash"), F.lit(True).alias("near"))
        found = written(texts.mapInArrow(_line_hashes, row).join(firsts.join(near, "hash", "left"), "hash")
                        .where((F.struct("id", "line") != F.col("first")) | F.col("near"))
                        .groupBy(F.col("id").alias("its document")).agg(F.collect_set("line").alias(name)))
    return docs.join(found, own == F.col("its document"), "left").drop("its document")


def text_without(text: Column, lines: Column) -> Column:
    """``text`` less the lines with the numbers ``lines``; unchanged if those are null."""
    kept = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(lines, i))
    return F.when(lines.isNull(), text).otherwise(F.array_join(kept, "\n"))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows ``(id_col, n_lines, n_removed, text_col)``: every document without repeated lines.

    A line that holds a word goes if an earlier one, by id and then by place, equals it or
    is within an edit distance of a fifth of the longer one's words. White space between
    words doesn't matter, and lines without a word stay. Null texts stay null and have no lines; a document
    that only repeats others ends up with an empty text. Rows with the same id and text count
    as one document; those with a null id are left as they are.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return with_repeated_lines(docs, "id", "text", "lines").select(
        F.col("id").alias(id_col), F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("lines"), F.lit(0)).alias("n_removed"),
        text_without(F.col("text"), F.col("lines")).alias(text_col))
