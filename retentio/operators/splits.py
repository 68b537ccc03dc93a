"""Seeded, reproducible customer splits, folds and class rebalancing.

Customers are ranked inside their class by ``md5('<seed>:<id>')``. The hash does
not depend on row order, partitioning or reruns, and is the same in any SQL
engine. Ranks are distributed: rows are cut by the first hex digits of the hash
(an order-preserving cut of a uniform key), each cut is counted, and the final
``row_number`` runs per (class, cut).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio import spec


def seeded_hash(seed: int, key: str = spec.ID):
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key)))


def hash_positions(df: DataFrame, groups: list[str], seed: int, key: str = spec.ID,
                   prefix_len: int = 3, name: str = "position") -> DataFrame:
    """1-based position of each row within ``groups`` in seeded-hash order."""
    cols = df.columns
    h = df.withColumn("_h", seeded_hash(seed, key)).withColumn(
        "_pfx", F.substring("_h", 1, prefix_len))
    counts = h.groupBy(*groups, "_pfx").agg(F.count(F.lit(1)).alias("_c"))
    wo = Window.partitionBy(*groups).orderBy("_pfx").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "_pfx", F.coalesce(F.sum("_c").over(wo), F.lit(0)).alias("_o"))
    w = Window.partitionBy(*groups, "_pfx").orderBy("_h", key)
    # The offset table has at most (classes x 16^prefix_len) rows.
    return (h.join(F.broadcast(offsets), [*groups, "_pfx"], "inner")
            .select(*cols, (F.col("_o") + F.row_number().over(w)).cast("long").alias(name)))


def class_counts(df: DataFrame, label: str = spec.LABEL) -> DataFrame:
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))


def split_quotas(counts: DataFrame, test_share: float | str = "0.2",
                label: str = spec.LABEL) -> DataFrame:
    """Per class test seats: floor(share * n_c), plus the ceil(share * n) remainder handed
    out by largest fractional part, ties to the higher label. Exact decimal arithmetic."""
    share = F.lit(Decimal(str(test_share)))
    exact = F.col("n_c").cast("decimal(38,0)") * share
    w = Window.partitionBy()
    base = counts.select(label, "n_c", F.floor(exact).cast("long").alias("_base"),
                         (exact - F.floor(exact)).alias("_frac"),
                         F.ceil(F.sum("n_c").over(w).cast("decimal(38,0)") * share)
                         .cast("long").alias("_total"))
    rank = F.row_number().over(Window.partitionBy().orderBy(F.col("_frac").desc(),
                                                          F.col(label).desc()))
    left = F.col("_total") - F.sum("_base").over(w)
    return base.select(label, "n_c", (F.col("_base") + F.when(rank <= left, 1).otherwise(0))
                       .cast("long").alias("quota"))


def stratified_split(customers: DataFrame, seed: int = 42, test_share: float | str = "0.2",
                     label: str = spec.LABEL) -> DataFrame:
    """Adds ``split`` ('train' or 'test') with exact per-class test counts."""
    quotas = split_quotas(class_counts(customers, label), test_share, label)
    ranked = hash_positions(customers, [label], seed, name="_pos")
    # One quota row per class.
    return (ranked.join(F.broadcast(quotas.select(label, "quota")), label, "inner")
            .withColumn(spec.SPLIT, F.when(F.col("_pos") <= F.col("quota"), F.lit("test"))
                        .otherwise(F.lit("train")))
            .drop("_pos", "quota"))


def stratified_folds(customers: DataFrame, k: int = 5, seed: int = 42,
                     label: str = spec.LABEL, name: str = "fold") -> DataFrame:
    """Adds folds 1..k dealt round-robin in seeded-hash order within each class,
    so fold sizes differ by at most one and the larger folds come first."""
    ranked = hash_positions(customers, [label], seed, name="_pos")
    return ranked.withColumn(name, (F.pmod(F.col("_pos") - 1, F.lit(k)) + 1).cast("int")) \
        .drop("_pos")


def class_weights(train: DataFrame, label: str = spec.LABEL) -> DataFrame:
    """Weight n / (2 n_c) per row, so each class sums to n / 2."""
    counts = class_counts(train, label)
    w = Window.partitionBy()
    weights = counts.select(label, (F.sum("n_c").over(w) / (2.0 * F.col("n_c"))).alias("weight"))
    return train.join(F.broadcast(weights), label, "inner")


def undersample_majority(train: DataFrame, seed: int = 42, label: str = spec.LABEL) -> DataFrame:
    """Every churner once and the same number of seeded, randomly chosen non-churners."""
    n1 = train.filter(F.col(label) == 1).agg(F.count(F.lit(1)).alias("_n1"))
    ranked = hash_positions(train.filter(F.col(label) == 0), [label], seed, name="_pos")
    picked = (ranked.join(F.broadcast(n1.withColumn(label, F.lit(0))), label, "inner")
              .filter(F.col("_pos") <= F.col("_n1")).drop("_pos", "_n1"))
    return train.filter(F.col(label) == 1).unionByName(picked)


def oversample_minority(train: DataFrame, seed: int = 42, label: str = spec.LABEL) -> DataFrame:
    """Non-churners once; each churner q or q+1 times so both classes reach n_0 rows
    (n_0 = q n_1 + r, the r churners first in seeded order get the extra copy)."""
    counts = train.groupBy().agg(
        F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).alias("_n0"),
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("_n1")).withColumn(label, F.lit(1))
    ranked = hash_positions(train.filter(F.col(label) == 1), [label], seed, name="_pos")
    copies = (F.floor(F.col("_n0") / F.col("_n1"))
              + F.when(F.col("_pos") <= F.pmod(F.col("_n0"), F.col("_n1")), 1).otherwise(0))
    minority = (ranked.join(F.broadcast(counts), label, "inner")
                .withColumn("_copy", F.explode(F.when(copies >= 1, F.sequence(
                    F.lit(1), copies.cast("int"))).otherwise(F.array().cast("array<int>"))))
                .drop("_pos", "_n0", "_n1", "_copy"))
    return train.filter(F.col(label) == 0).unionByName(minority)
