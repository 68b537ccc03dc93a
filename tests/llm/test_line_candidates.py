"""Which lines are compared with each other, and that no near line is missed by it."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from retentio.llm import line_dedup


def _members(*lines: tuple[int, int, int, int]) -> pa.RecordBatch:
    members = np.array(list(lines), dtype=line_dedup.MEMBER)
    return pa.RecordBatch.from_arrays([pa.array([0], pa.int32()), pa.array([members.tobytes()], pa.binary())], names=["part", "members"])


def test_unlike_lines_that_share_a_key_are_not_compared():
    unlike = [(5, n, 10, 0xFFFF << 16 * n) for n in range(4)]
    near = [(9, 20, 10, 0b0111), (9, 21, 10, 0b1110), (9, 22, 10, 0xFFFF << 32)]
    out = [row for batch in line_dedup._shared_keys(iter([_members(*unlike, *near)])) for row in batch.to_pylist()]
    assert [(r["key"], {r["n"], r["b_n"]}) for r in out] == [(9, {20, 21})]


def test_lines_near_a_later_one_than_the_earliest_are_found(spark):
    # Each line differs from the one before it in two of twenty words, so it is near the last two only.
    rng = random.Random(4)
    line, lines = [f"w{rng.randrange(10**6)}" for _ in range(20)], []
    for step in range(30):
        line = [f"v{step}x{i}" if i in (2 * step % 20, (2 * step + 1) % 20) else w for i, w in enumerate(line)]
        lines.append(" ".join(line))
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "doc_id long, text string")
    got = {r["doc_id"]: r["n_removed"] for r in line_dedup.without_repeats(docs).collect()}
    assert got == {i: int(i > 0) for i in range(30)}
