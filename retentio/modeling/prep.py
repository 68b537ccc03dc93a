"""Feature preparation fitted on training rows only.

* Median imputation: each numeric feature gets the exact median of its training
  values; a missing indicator is added for features that had nulls when fitted.
* Standard scaling: training mean and population standard deviation (scale 1 for a
  constant column).
* One-hot encoding: null reads as 'MISSING'; one column per training category;
  unseen values give all zeros.

``Encoding`` lays the same features out as the array that models read.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio import spec
from retentio.operators.ordering import exact_quantiles

MISSING = "MISSING"


def training_medians(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per feature: exact median of non-null training values and whether nulls occurred."""
    long = train.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], list(columns), "feature", "value")
    nulls = long.groupBy("feature").agg(F.count_if(F.col("value").isNull()).alias("_nulls"))
    med = exact_quantiles(long, ["feature"], "value", {"median": 0.5})
    return nulls.join(med, "feature", "left").select(
        "feature", "median", (F.col("_nulls") > 0).alias("had_nulls"))


@dataclass(frozen=True)
class Encoding:
    """How a customer row becomes the numbers that models read.

    Per numeric feature its value (NaN where missing, which each fit fills with the median
    of its own training rows) and a missing indicator; per category a 0/1 column. Columns
    that are constant in a fit's training rows have no effect on its model, so a category
    that they lack scores like one never seen.
    """

    numeric: tuple[str, ...]
    categories: dict[str, list[str]]

    @property
    def sources(self) -> list[str]:
        """The source feature of every number, in order."""
        return [*self.numeric, *self.numeric, *(f for f, known in self.categories.items() for _ in known)]

    def column(self) -> Column:
        values = [F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for c in self.numeric]
        missing = [F.col(c).isNull().cast("double") for c in self.numeric]
        marks = [(F.coalesce(F.col(f), F.lit(MISSING)) == F.lit(v)).cast("double")
                 for f, known in self.categories.items() for v in known]
        return F.array(*values, *missing, *marks)


def encoding(train: DataFrame, numeric: Sequence[str] = tuple(spec.NUMERIC_FEATURES),
             categorical: Sequence[str] = tuple(spec.CATEGORICAL_FEATURES)) -> Encoding:
    """The encoding with the categories of the training rows; a code list stays short at any size."""
    known = train.agg(*[F.sort_array(F.collect_set(F.coalesce(F.col(c), F.lit(MISSING)))).alias(c)
                        for c in categorical]).first()
    return Encoding(tuple(numeric), {c: list(known[c]) for c in categorical})


def median_impute_long(rows: DataFrame, train: DataFrame,
                       columns: Sequence[str] = tuple(spec.NUMERIC_FEATURES), keep: Sequence[str] = ()) -> DataFrame:
    """(id, *keep, feature, imputed_value, missing_indicator) for every row and numeric feature."""
    stats = training_medians(train, columns)
    long = rows.select(spec.ID, *keep, *[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [spec.ID, *keep], list(columns), "feature", "value")
    # One statistics row per feature.
    j = long.join(F.broadcast(stats), "feature", "inner")
    return j.select(spec.ID, *keep, "feature", F.coalesce("value", "median").alias("imputed_value"),
                    F.when(F.col("had_nulls"), F.col("value").isNull().cast("double"))
                    .alias("missing_indicator"))


def standard_scale_long(imputed: DataFrame, train: DataFrame | Column) -> DataFrame:
    """Scales imputed values with the training mean and population standard deviation.

    ``train`` holds the ids of the training rows, or is a condition that they meet. A
    condition spares a join of all values of all features.
    """
    trained = imputed.filter(train) if isinstance(train, Column) else imputed.join(train, spec.ID, "left_semi")
    stats = (trained.groupBy("feature")
             .agg(F.avg("imputed_value").alias("_mean"),
                  F.stddev_pop("imputed_value").alias("_std")))
    scale = F.when((F.col("_std").isNull()) | (F.col("_std") == 0), F.lit(1.0)).otherwise(F.col("_std"))
    return (imputed.join(F.broadcast(stats), "feature", "inner")
            .select(spec.ID, "feature", ((F.col("imputed_value") - F.col("_mean")) / scale)
                    .alias("scaled_value")))


def one_hot_long(rows: DataFrame, train: DataFrame,
                 columns: Sequence[str] = ("has_gas", "channel_sales", "origin_up")) -> DataFrame:
    """(id, feature, category, indicator) over all training categories of each feature."""
    def long(df):
        return df.select(spec.ID, *[F.coalesce(F.col(c), F.lit(MISSING)).alias(c) for c in columns]) \
            .unpivot([spec.ID], list(columns), "feature", "value")

    cats = long(train).select("feature", F.col("value").alias("category")).distinct()
    j = long(rows).join(cats, "feature", "inner")
    return j.select(spec.ID, "feature", "category",
                    (F.col("value") == F.col("category")).cast("double").alias("indicator"))
