"""Shared table helpers: written intermediates, bounded labelled samples, groups, components."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.session import shared_folder


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def written(df: DataFrame) -> DataFrame:
    """Writes ``df`` to a new folder of the cluster's shared folder and reads it back.

    Later stages then start from files that every executor reaches, so that a lost
    executor never makes the steps before run again.
    """
    return _written_below(df, f"{shared_folder(df.sparkSession)}/retentio-llm")


def _written_below(df: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def tables_freed(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function like ``written``; what it wrote is deleted at the end."""
    folder = f"{shared_folder(spark)}/retentio-llm/{uuid.uuid4().hex}"
    try:
        yield lambda df: _written_below(df, folder)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark deletes the shuffle files of a query when the query ends.

    For steps that write what they make: nothing reads these files again, but they would
    stay on the executors' disks until the JVM's next garbage collection.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def unit_hash(*cols: Column | str) -> Column:
    """A number in [0, 1) that depends on the columns alone."""
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 30)) / F.lit(float(1 << 30))


def bounded_sample(df: DataFrame, key: str, by: str, rows: int) -> DataFrame:
    """About ``rows`` rows for each value of ``by`` (all of them where there are fewer).

    The share kept follows each value's count, so the sample stays the same size
    however large the table grows, and the same rows come back on every run.
    """
    counts = {r[by]: r["count"] for r in df.groupBy(by).count().collect()}
    share = F.lit(0.0)
    for value, count in counts.items():
        if value is not None:
            share = F.when(F.col(by) == F.lit(value), F.lit(rows / count)).otherwise(share)
    return df.where(unit_hash(key) < share)


def tree_summed(vectors: DataFrame, zero: np.ndarray, depth: int = 4) -> np.ndarray:
    """The sum of one binary column of vectors like ``zero``; only a few partial sums reach the driver."""
    def read(rows: Iterator) -> Iterator[np.ndarray]:
        total = zero.copy()
        for row in rows:
            total += np.frombuffer(row[0], dtype=zero.dtype).reshape(zero.shape)
        yield total

    return vectors.rdd.mapPartitions(read).treeReduce(np.add, depth)


def in_groups(keys: list[str], work: Callable[[pd.DataFrame], pd.DataFrame]
              ) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """For ``mapInPandas`` over partitions sorted by ``keys``: applies ``work`` to each group.

    Groups run over batch borders. One result per batch keeps thousands of tiny
    groups from paying for a message each.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            if rows.empty:
                continue
            group = (rows[keys] != rows[keys].shift()).any(axis=1).to_numpy().cumsum()
            last = group == group[-1]
            held = rows[last]
            if not last.all():
                yield pd.concat([work(g) for _, g in rows[~last].groupby(group[~last], sort=False)])
        if held is not None:
            yield work(held)
    return run


def components(links: DataFrame) -> DataFrame:
    """Connected components of links ``(a, b)``: rows ``(node, component)``, the smallest node.

    Alternates two steps that hang neighbours on the smallest node near them, until
    every node hangs on the smallest of its component. Both steps are aggregations
    and joins, so no node's neighbours are ever gathered in one place.
    """
    edges = written(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct(F.col("a"), F.col("m").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = written(small.select("e.a", "e.b").where("a != b").distinct())
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark:
            break
        mark = seen
    roots = edges.select(F.col("b").alias("node")).distinct()
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.withColumn("component", F.col("node"))))
