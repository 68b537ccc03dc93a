"""Severity of toxic language from an ordinal model over sparse word features.

A cumulative-link model has one weight for each feature, shared by all grades, and an
ordered threshold between any two grades: P(grade <= k) = logistic(threshold_k - weights).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.features import found_features, telling_features
from retentio.llm.tables import bounded_sample
from retentio.llm.textbytes import in_blocks


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class OrdinalModel:
    features: np.ndarray  #: sorted hashes
    weights: np.ndarray
    thresholds: np.ndarray  #: ascending, one less than grades

    def expected(self, sums: np.ndarray) -> np.ndarray:
        """The expected grade for sums of weights: the chances of exceeding each grade, added up."""
        return _logistic(sums[:, None] - self.thresholds[None, :]).sum(axis=1)


def fit_ordinal(owner: np.ndarray, feature: np.ndarray, scale: np.ndarray, grades: np.ndarray,
                steps: int = 400, ridge: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of the cumulative-link model, by gradient steps with momentum.

    ``owner`` and ``feature`` list the features that each row has, ``scale`` their values.
    Thresholds are a start and positive gaps, so they stay in order.
    """
    levels = int(grades.max()) if len(grades) else 1
    weights, shape = np.full(len(scale), 0.3), np.concatenate([[2.0], np.full(max(0, levels - 1), 0.5)])
    state = [np.zeros(len(weights) + len(shape)) for _ in range(2)]
    n = max(1, len(grades))
    for step in range(1, steps + 1):
        gaps = np.concatenate([shape[:1], np.exp(shape[1:])])
        cuts = np.concatenate([[-np.inf], np.cumsum(gaps), [np.inf]])
        sums = np.bincount(owner, weights=(weights * scale)[feature], minlength=len(grades))
        up, down = _logistic(cuts[grades + 1] - sums), _logistic(cuts[grades] - sums)
        up[grades == levels], down[grades == 0] = 1.0, 0.0
        chance = np.maximum(up - down, 1e-12)
        d_up, d_down = up * (1 - up) / chance, down * (1 - down) / chance
        d_sums = (d_up - d_down) / n
        d_cuts = np.bincount(grades, weights=-d_up, minlength=levels + 1)[:levels] / n
        d_cuts += np.bincount(grades, weights=d_down, minlength=levels + 1)[1:levels + 1] / n
        d_gaps = np.cumsum(d_cuts[::-1])[::-1] * np.concatenate([[1.0], gaps[1:]])
        slope = np.concatenate([
            np.bincount(feature, weights=d_sums[owner], minlength=len(scale)) * scale + ridge * weights, d_gaps])
        state[0] = 0.9 * state[0] + 0.1 * slope
        state[1] = 0.99 * state[1] + 0.01 * slope ** 2
        move = 0.05 * state[0] / (1 - 0.9 ** step) / (np.sqrt(state[1] / (1 - 0.99 ** step)) + 1e-8)
        weights, shape = weights - move[:len(weights)], shape - move[len(weights):]
    return weights * scale, np.cumsum(np.concatenate([shape[:1], np.exp(shape[1:])]))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          grade_col: str = "toxic", sample_rows: int = 8_000, levels: int = 3) -> OrdinalModel | None:
    """Fits the model on about ``sample_rows`` labelled documents of each grade.

    Labels that only tell toxic (1) from clean (0) are refined: toxic documents are graded
    1 to ``levels`` by how many telling words they hold, in equal groups. Labels that have
    more grades are used as they are. None if no word tells the grades apart.
    """
    chosen = bounded_sample(labels.select(F.col(id_col).alias("id"), F.col(grade_col).cast("int").alias("grade"))
                            .where("grade is not null"), "id", "grade", sample_rows)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(chosen), "id").select("text", "grade", (F.col("grade") > 0).alias("marked"))
    features, odds = telling_features(rows)
    if not len(features):
        return None

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in in_blocks(batch.column(0), lower=True):
                which, owner = found_features(texts, features)
                ends = np.searchsorted(owner, np.arange(len(texts.first)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(row, len(ends) - 1),
                     pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(which))], names=["grade", "found"])

    sample = rows.select("text", "grade").mapInArrow(find, "grade int, found array<long>").toPandas()
    grades = sample["grade"].to_numpy().astype(np.int64)
    sizes = sample["found"].map(len).to_numpy()
    if grades.max() == 1 and levels > 1:
        toxic = np.flatnonzero(grades == 1)
        place = np.argsort(np.argsort(sizes[toxic], kind="stable"))
        grades[toxic] = 1 + place * levels // len(toxic)
    weights, thresholds = fit_ordinal(np.repeat(np.arange(len(grades)), sizes),
                                      np.concatenate(sample["found"].to_list()).astype(np.int64), odds, grades)
    return OrdinalModel(features, weights, thresholds)


def severity(docs: DataFrame, model: OrdinalModel | None, id_col: str = "doc_id", text_col: str = "text",
             toxic_from: float = 0.5) -> DataFrame:
    """Rows ``(id_col, severity, toxic)`` for each whole text.

    ``severity`` is the expected grade, 0 (clean) upwards; ``toxic`` is true from
    ``toxic_from``. Null and empty texts, and all texts if there is no model, have severity
    0. Ids and repeated rows pass through as they are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in in_blocks(batch.column(1), lower=True):
                n = len(texts.first) - 1
                grade = np.zeros(n)
                if model is not None:
                    which, owner = found_features(texts, model.features)
                    grade = model.expected(np.bincount(owner, weights=model.weights[which], minlength=n))
                    grade[np.diff(texts.first) == 0] = 0.0
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, n), pa.array(grade), pa.array(grade >= toxic_from)],
                    names=["id", "severity", "toxic"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, severity double, toxic boolean").withColumnRenamed("id", id_col)
