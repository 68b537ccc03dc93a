"""Session helpers: where jobs keep written tables, and the session settings the jobs expect."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Written intermediate tables and streaming checkpoints go below it, so that any
    executor can read them back after another one was lost.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = sc.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return base.rstrip("/")


def job_folder(spark: SparkSession, source_dir: str, job: str) -> str:
    """A folder for one job's outputs over one source folder, stable across reruns."""
    key = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_folder(spark)}/retentio/{key}/{job}"


def default_buckets(spark: SparkSession) -> int:
    """Number of ordered buckets the distributed ranking helpers use.

    It follows the shuffle partition count, which a cluster sizes to its data.
    """
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return 200


def materialize(df):
    """Cuts a long lineage that is read several times.

    Uses a reliable checkpoint into the cluster's checkpoint folder, so a lost
    executor never forces the upstream stages to run again.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_folder(spark) + "/rdd-checkpoints")
    return df.checkpoint(eager=True)
