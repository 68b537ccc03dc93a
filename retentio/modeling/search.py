"""Seeded random search and nested cross-validation, one Spark task per fit.

All fits read one broadcast table of at most ``LABELLED_ROWS`` encoded training rows.
Medians, class weights and scaling are fitted inside each fit's own rows. The fitted
models then score customer tables of any size where the rows lie.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retentio import spec
from retentio.modeling import learners
from retentio.modeling.families import Family, params_json
from retentio.modeling.prep import Encoding
from retentio.operators import splits

# Labelled rows that models are fitted on. A larger training split gives a seeded random
# part of this size; everyone in it is still scored.
LABELLED_ROWS = 50_000
INNER_FOLDS = 3
# The "fold" of the model that is fitted on all training rows.
FINAL = 0


@dataclass(frozen=True)
class LabelledRows:
    x: np.ndarray
    y: np.ndarray
    fold: np.ndarray


def labelled_rows(folds: DataFrame, encoding: Encoding, limit: int = LABELLED_ROWS) -> Broadcast:
    """The rows that fits read, in id order, with their outer folds."""
    picked = folds.orderBy(splits.seeded_hash(7), spec.ID).limit(limit)
    rows = picked.select(spec.ID, F.col(spec.LABEL).cast("double").alias("y"), "fold",
                         encoding.column().alias("x")).toPandas().sort_values(spec.ID)
    return folds.sparkSession.sparkContext.broadcast(
        LabelledRows(np.vstack(rows["x"].to_numpy()), rows["y"].to_numpy(), rows["fold"].to_numpy()))


def in_tasks(spark: SparkSession, work: Callable[[Any], tuple], items: Sequence, schema: str) -> DataFrame:
    """One row per item, each worked out in a task of its own."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches):
        for batch in batches:
            yield pd.DataFrame([work(items[i]) for i in batch["id"]], columns=names)

    return spark.range(0, len(items), 1, len(items)).mapInPandas(run, schema)


def dealt(y: np.ndarray, folds: int, seed: int) -> np.ndarray:
    """Seeded folds 0.. of equal size within each class."""
    rng = np.random.default_rng(seed)
    out = np.zeros(len(y), dtype=int)
    for label in (0, 1):
        members = rng.permutation(np.flatnonzero(y == label))
        out[members] = np.arange(len(members)) % folds
    return out


def inner_score(family: Family, params: dict[str, Any], rows: LabelledRows, outer: int, inner: int,
                seed: int) -> float | None:
    """Average precision on one inner fold of a fit on the others; the outer fold stays unseen."""
    seen = rows.fold != outer
    x, y = rows.x[seen], rows.y[seen]
    held = dealt(y, INNER_FOLDS, seed) == inner
    fitted = int((~held).sum())
    _, scores = family.fit(params, np.concatenate([x[~held], x[held]]), y[~held], seed)
    return learners.average_precision(y[held], scores[fitted:])


def searched(spark: SparkSession, family: Family, shared: Broadcast, seeds: dict[int, int]) -> DataFrame:
    """Every drawn setting of each outer fold's search: (fold, draw, params, mean_ap, rank).

    ``seeds`` gives the seed of the search that leaves out each fold.
    """
    trials = [(fold, draw, inner, params) for fold, seed in seeds.items()
              for draw, params in enumerate(family.sample(family.draws, seed), start=1) for inner in range(INNER_FOLDS)]
    trials.sort(key=lambda trial: -trial[3].get("n_estimators", 0))  # long fits first, so that none is left over at the end

    def run(trial):
        fold, draw, inner, params = trial
        return fold, draw, params_json(params), inner_score(family, params, shared.value, fold, inner, seeds[fold])

    scores = in_tasks(spark, run, trials, "fold int, draw int, params string, ap double")
    means = scores.groupBy("fold", "draw", "params").agg(F.avg("ap").alias("mean_ap"))
    # A search has a handful of draws.
    order = F.row_number().over(Window.partitionBy("fold").orderBy(F.desc_nulls_last("mean_ap"), "draw"))
    return means.withColumn("rank", order)


def fitted(spark: SparkSession, family: Family, shared: Broadcast, chosen: dict[int, str],
           seeds: dict[int, int]) -> DataFrame:
    """One model per outer fold, fitted with its chosen settings on all other folds."""
    def run(choice):
        fold, params = choice
        rows = shared.value
        seen = rows.fold != fold
        model, _ = family.fit(json.loads(params), rows.x[seen], rows.y[seen], seeds[fold])
        return fold, params, learners.as_bytes(learners.with_covers(model, rows.x[seen]))

    return in_tasks(spark, run, sorted(chosen.items()), "fold int, params string, model binary")


def scored(rows: DataFrame, encoding: Encoding, models: dict[int, bytes], keep: Sequence[str],
           name: str = "score") -> DataFrame:
    """``keep`` and the score of every row by the model of its ``fold`` (the final one without a fold)."""
    shared = rows.sparkSession.sparkContext.broadcast(models)
    fold = F.col("fold") if "fold" in rows.columns else F.lit(FINAL)
    table = rows.select(*keep, fold.cast("int").alias("_fold"), encoding.column().alias("_x"))

    def run(batches):
        known = {f: learners.from_bytes(data) for f, data in shared.value.items()}
        for batch in batches:
            score = np.zeros(len(batch))
            for f in batch["_fold"].unique():
                here = (batch["_fold"] == f).to_numpy()
                score[here] = learners.predict(known[f], np.vstack(batch["_x"][here].to_numpy()))
            yield batch[list(keep)].assign(**{name: score})

    kept = ", ".join(f"`{c}` {t}" for c, t in table.select(*keep).dtypes)
    return table.mapInPandas(run, f"{kept}, `{name}` double")
