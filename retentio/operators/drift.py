"""How far a population has moved from the one that a model was trained on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.operators.ordering import running_sums

LEAST_SHARE = 0.0001  #: stands in for an empty bin's share, whose logarithm would be infinite
BINS = 10


def _counts(reference: DataFrame, current: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rows of both populations per feature and distinct value: ``number`` or ``word``."""
    texts = [f for f in features if dict(reference.dtypes)[f] == "string"]
    numbers = [f for f in features if f not in texts]
    both = (reference.select(F.lit(1).alias("_r"), F.lit(0).alias("_c"), *features)
            .unionByName(current.select(F.lit(0).alias("_r"), F.lit(1).alias("_c"), *features)))
    parts = []
    if numbers:
        rounded = both.select("_r", "_c", *[F.round(F.col(f).cast("double"), 6).alias(f) for f in numbers])
        parts.append(rounded.unpivot(["_r", "_c"], numbers, "feature", "number").withColumn("word", F.lit(None).cast("string")))
    if texts:
        parts.append(both.select("_r", "_c", *texts).unpivot(["_r", "_c"], texts, "feature", "word")
                     .withColumn("number", F.lit(None).cast("double")))
    long = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return long.groupBy("feature", "number", "word").agg(F.sum("_r").alias("_r"), F.sum("_c").alias("_c"))


def _decile_edges(counts: DataFrame) -> DataFrame:
    """Per numeric feature, the distinct reference values at the places ceil(k m / 10)."""
    known = counts.where("number is not null and _r > 0").select("feature", "number", "_r")
    totals = known.groupBy("feature").agg(F.sum("_r").alias("_m"))
    # One totals row per feature.
    placed = running_sums(known, ["feature"], ["number"], ["_r"]).join(F.broadcast(totals), "feature")
    places = F.array(*[F.expr(f"(_m * {k} + {BINS - 1}) div {BINS}") for k in range(1, BINS)])
    edge = F.exists(places, lambda p: (p > F.col("cum__r") - F.col("_r")) & (p <= F.col("cum__r")))
    return placed.where(edge).groupBy("feature").agg(F.collect_list("number").alias("_edges"))


def population_stability(reference: DataFrame, current: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature: rows and null shares of both populations, and the stability index between them.

    Numbers fall into right-closed bins between the reference deciles, each text is a bin,
    and so is null. The index is null if either population is empty.
    """
    counts = _counts(reference, current, features)
    # At most nine edges per feature.
    binned = counts.join(F.broadcast(_decile_edges(counts)), "feature", "left").withColumn(
        "_bin", F.when(F.col("number").isNotNull(), F.coalesce(
            F.size(F.filter("_edges", lambda e: e < F.col("number"))), F.lit(0))))
    bins = binned.groupBy("feature", "_bin", "word").agg(F.sum("_r").alias("_r"), F.sum("_c").alias("_c"))
    totals = bins.groupBy("feature").agg(F.sum("_r").alias("_rs"), F.sum("_c").alias("_cs"))
    r, c = (F.greatest(F.try_divide(F.col(n), F.col(f"{n}s")), F.lit(LEAST_SHARE)) for n in ("_r", "_c"))
    null = F.col("_bin").isNull() & F.col("word").isNull()
    found = bins.join(F.broadcast(totals), "feature").groupBy("feature", "_rs", "_cs").agg(
        F.sum((c - r) * F.log(c / r)).alias("psi"),
        F.sum(F.when(null, F.col("_r")).otherwise(0)).alias("_rn"), F.sum(F.when(null, F.col("_c")).otherwise(0)).alias("_cn"))
    names = reference.sparkSession.createDataFrame([(f,) for f in features], "feature string")

    def rate(nulls: str, rows: str):
        return F.coalesce(F.try_divide(F.col(nulls), F.col(rows)), F.lit(0.0))

    return names.join(found, "feature", "left").select(
        "feature", F.coalesce("_rs", F.lit(0)).cast("long").alias("reference_count"),
        F.coalesce("_cs", F.lit(0)).cast("long").alias("current_count"),
        rate("_rn", "_rs").alias("reference_null_rate"), rate("_cn", "_cs").alias("current_null_rate"),
        F.when((F.col("_rs") > 0) & (F.col("_cs") > 0), F.col("psi")).alias("psi"))
