"""Turns ranking scores into probabilities with a fitted non-decreasing step function."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_steps(scores: DataFrame, score: str, label: str) -> DataFrame:
    """Rows ``(from_score, probability)`` of the non-decreasing fit with the least squared error.

    Rows are counted per distinct score first, so equal scores get one value. The steps are
    distinct fractions of whole numbers of rows, so n rows give at most about n^(2/3) of them.
    """
    counted = scores.where(F.col(score).isNotNull() & F.col(label).isNotNull()).groupBy(
        F.col(score).cast("double").alias("from_score")).agg(
        F.avg(F.col(label).cast("double")).alias("rate"), F.count("*").cast("double").alias("rows"))
    model = IsotonicRegression(featuresCol="from_score", labelCol="rate", weightCol="rows").fit(counted)
    steps = pd.DataFrame({"from_score": model.boundaries.toArray(), "probability": np.clip(model.predictions.toArray(), 0, 1)})
    return scores.sparkSession.createDataFrame(steps, "from_score double, probability double")


def calibrated(rows: DataFrame, steps: DataFrame, score: str, name: str = "churn_probability") -> DataFrame:
    """Adds the value at the greatest fitted score up to ``score``, or at the lowest; null for a null score."""
    known = steps.orderBy("from_score").toPandas()
    shared = rows.sparkSession.sparkContext.broadcast((known["from_score"].to_numpy(), known["probability"].to_numpy()))

    @F.pandas_udf("double")
    def look_up(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        starts, values = shared.value
        for batch in batches:
            at = np.maximum(np.searchsorted(starts, batch.to_numpy(), side="right") - 1, 0)
            yield pd.Series(values[at]).where(batch.notna().to_numpy())

    return rows.withColumn(name, look_up(F.col(score).cast("double")))
