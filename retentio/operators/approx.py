"""Approximate aggregates for very large inputs.

They trade an explicit, bounded error for one pass with mergeable sketches:
HyperLogLog++ for distinct counts and Greenwald-Khanna summaries for quantiles.
Every quantile returned is an actual value of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio import spec

# Relative rank error of the quantile summaries is 1 / ACCURACY.
ACCURACY = 10000
# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.005


def approx_distinct_ids(client_raw: DataFrame, price_raw: DataFrame, key: str = spec.ID) -> DataFrame:
    """Approximate distinct ids in each table and in both."""
    # Distinct ids first, so that an id with many price rows is combined before it is shuffled.
    both = client_raw.select(key).distinct().join(price_raw.select(key).distinct(), key, "left_semi")
    rows = [
        client_raw.agg(F.approx_count_distinct(key, DISTINCT_RSD).alias("n"))
        .select(F.lit("client_ids").alias("measure"), F.col("n").alias("approx_count")),
        price_raw.agg(F.approx_count_distinct(key, DISTINCT_RSD).alias("n"))
        .select(F.lit("price_ids").alias("measure"), F.col("n").alias("approx_count")),
        both.agg(F.approx_count_distinct(key, DISTINCT_RSD).alias("n"))
        .select(F.lit("both").alias("measure"), F.col("n").alias("approx_count")),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.select("measure", F.col("approx_count").cast("long"))


def approx_quantiles(df: DataFrame, groups: Sequence[str], value: str,
                     probs: dict[str, float], count_name: str = "rows") -> DataFrame:
    """Per group: the exact non-null count and approximate quantiles of ``value``."""
    names = list(probs)
    qs = F.percentile_approx(F.col(value), [probs[n] for n in names], ACCURACY)
    out = df.groupBy(*groups).agg(
        F.count(value).cast("long").alias(count_name), qs.alias("_q"))
    return out.select(*groups, count_name,
                      *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def approx_column_percentiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """1st, 25th, 50th, 75th and 99th percentiles of every column, from one long table."""
    long = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "value")
    return approx_quantiles(long, ["column_name"], "value",
                            {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99},
                            count_name="count")
