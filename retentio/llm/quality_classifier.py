"""Document quality from a kernel machine over document statistics.

Random cosines of the standardised statistics approximate a Gaussian kernel. Each
partition adds up its part of the normal equations, whose size does not depend on the
rows; their sum gives ridge weights, and an isotonic step turns scores into chances.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.features import STATISTICS, statistics
from retentio.llm.tables import written
from retentio.llm.textbytes import in_blocks

COSINES = 256
PARTS = 16  #: partitions that add up normal equations; bounds what reaches the driver


def described(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows ``(id, x)`` with the statistics of each whole text; zeros for null and empty ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in in_blocks(batch.column(1)):
                x = statistics(texts)
                ends = np.arange(len(x) + 1, dtype=np.int32) * len(STATISTICS)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(x)), pa.ListArray.from_arrays(ends, pa.array(x.ravel()))],
                    names=["id", "x"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, x array<double>")


@dataclass
class KernelModel:
    middle: np.ndarray
    spread: np.ndarray
    waves: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray | None = None
    steps: tuple[np.ndarray, np.ndarray] | None = None  #: scores and their calibrated chances

    def cosines(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.middle) / self.spread, -8, 8)
        return np.hstack([np.cos(z @ self.waves + self.shifts) * np.sqrt(2 / COSINES), np.ones((len(x), 1))])

    def chance(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.cosines(x) @ self.weights, *self.steps)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values`` by weighted squares."""
    blocks: list[list[float]] = []
    for v, w in zip(values, weights, strict=True):
        blocks.append([v, w, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            b, a = blocks.pop(), blocks.pop()
            total = a[1] + b[1]
            blocks.append([(a[0] * a[1] + b[0] * b[1]) / total, total, a[2] + b[2]])
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def train(rows: DataFrame, ridge: float = 1e-3, width: float = 4.0, seed: int = 11) -> KernelModel | None:
    """Fits the model on all labelled rows ``(id, x, y)``, ``y`` being 0 or 1.

    A fifth of the rows, by a hash of the id, is left to the isotonic step. None if there
    are no labels.
    """
    rows = written(rows.where("y is not null").select(
        "x", F.col("y").cast("double").alias("y"), (F.pmod(F.xxhash64("id"), F.lit(5)) == 0).alias("calibrates")))
    moments = rows.select(*(F.col("x")[k].alias(str(k)) for k in range(len(STATISTICS)))).agg(
        F.count("*"), *(f(str(k)) for k in range(len(STATISTICS)) for f in (F.avg, F.stddev_pop))).first()
    if not moments[0]:
        return None
    rng = np.random.default_rng(seed)
    model = KernelModel(np.array(moments[1::2]), np.maximum(np.array(moments[2::2]), 1e-6),
                        rng.normal(0, 1 / width, (len(STATISTICS), COSINES)), rng.uniform(0, 2 * np.pi, COSINES))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left, right = np.zeros((COSINES + 1, COSINES + 1)), np.zeros(COSINES + 1)
        for batch in batches:
            if len(batch):
                z = model.cosines(np.stack(batch["x"]))
                left, right = left + z.T @ z, right + z.T @ batch["y"].to_numpy()
        yield pd.DataFrame({"left": [left.tobytes()], "right": [right.tobytes()]})

    parts = rows.where("not calibrates").select("x", "y").coalesce(PARTS).mapInPandas(add_up, "left binary, right binary").collect()
    left = sum(np.frombuffer(p["left"]) for p in parts).reshape(COSINES + 1, -1)
    right = sum(np.frombuffer(p["right"]) for p in parts)
    model.weights = np.linalg.solve(left + ridge * max(1.0, left[-1, -1]) / COSINES * np.eye(COSINES + 1), right)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"bin": np.round(model.cosines(np.stack(batch["x"])) @ model.weights * 500).astype(int),
                                    "y": batch["y"]})

    bins = (rows.where("calibrates").select("x", "y").mapInPandas(score, "bin int, y double")
            .groupBy("bin").agg(F.avg("y").alias("y"), F.count("*").alias("n")).orderBy("bin").toPandas())
    if bins.empty:
        bins = pd.DataFrame({"bin": [0, 500], "y": [0.0, 1.0], "n": [1, 1]})
    model.steps = (bins["bin"].to_numpy() / 500, np.clip(isotonic(bins["y"].to_numpy(), bins["n"].to_numpy()), 0, 1))
    return model


def scored(described_docs: DataFrame, model: KernelModel | None, predicts_from: float = 0.7) -> DataFrame:
    """Rows ``(id, score, predicted)``: the chance that a document is good, and whether it is enough.

    Null and empty texts are scored by their statistics, all 0. Without a model every
    score is 0.5.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                score = model.chance(np.stack(batch["x"])) if model else np.full(len(batch), 0.5)
                yield pd.DataFrame({"id": batch["id"], "score": score, "predicted": (score >= predicts_from).astype("int32")})

    kind = described_docs.schema["id"].dataType.simpleString()
    return described_docs.mapInPandas(run, f"id {kind}, score double, predicted int")
