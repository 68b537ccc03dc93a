"""Typing, de-duplication and quarantine of the raw customer and price tables.

Both tables arrive dirty: exact repeated rows, keys that come twice with different
values, unreadable dates and non-finite numbers. Ingestion

* types dates strictly (``yyyy-MM-dd`` only) and turns NaN and infinities into null,
* collapses exact repeats (judged after typing),
* quarantines every key that still has more than one version, with all its rows,
* reports the surplus rows and keys.

The de-duplication is one partial aggregation over the keys, which holds the least and the
greatest value of each column: where these are equal, so are all rows of the key. Map-side
combining collapses a key's rows before they are shuffled, so one key holding a large share
of the rows never lands whole in one task.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio import spec
from retentio.functions.columns import finite_or_null, strict_date
from retentio.session import job_folder
from retentio.sources import tables


@dataclass
class Ingested:
    """Result of ingesting one table."""

    clean: DataFrame
    quarantine: DataFrame
    report: DataFrame


def type_columns(raw: DataFrame, columns: Sequence[tuple[str, str]],
                 date_columns: Sequence[str]) -> DataFrame:
    out = []
    for name, typ in columns:
        c = F.col(name)
        if name in date_columns:
            out.append(strict_date(c).alias(name))
        elif typ == "double":
            out.append(finite_or_null(c).alias(name))
        else:
            out.append(c.cast(typ).alias(name))
    return raw.select(*out)


def type_client(raw: DataFrame) -> DataFrame:
    return type_columns(raw, spec.CLIENT_RAW_COLUMNS, spec.CLIENT_DATE_COLUMNS)


def type_price(raw: DataFrame) -> DataFrame:
    return type_columns(raw, spec.PRICE_RAW_COLUMNS, ["price_date"])


def _as_is(df: DataFrame) -> DataFrame:
    return df


def collapse_versions(typed: DataFrame, keys: Sequence[str],
                      keep: Callable[[DataFrame], DataFrame] = _as_is
                      ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Splits typed rows into single-version keys and the rows of conflicting keys.

    Returns ``(clean, conflicting_rows, counts)`` where ``clean`` holds one row per
    key whose rows are all equal, and ``counts`` is a one-row table with
    ``total_rows``, ``distinct_rows`` and ``distinct_keys``. ``keep`` is applied to
    the per-key aggregate and to the conflicting rows, which several of these read, so a
    job writing all three can checkpoint them instead of working them out again.
    """
    cols = typed.columns
    rest = [c for c in cols if c not in keys]
    doubles = {c for c, t in typed.dtypes if t == "double"}
    # Adding 0.0 turns -0.0 into 0.0.
    values = {c: F.col(c) + F.lit(0.0) if c in doubles else F.col(c) for c in rest}
    # Least and greatest values leave nulls out, so which columns are null is compared apart.
    nulls = sum((F.col(c).isNull().cast("long") * (1 << i) for i, c in enumerate(rest)), F.lit(0))
    per_key = typed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"), F.min(nulls).alias("_least"), F.max(nulls).alias("_most"),
        *[F.min(v).alias(c) for c, v in values.items()], *[F.max(v).alias(f"_most_{c}") for c, v in values.items()])
    same = F.col("_least") == F.col("_most")
    for c in rest:
        same = same & F.col(c).eqNullSafe(F.col(f"_most_{c}"))
    per_key = keep(per_key.select(*cols, "_rows", same.alias("_same")))
    # Equal ids side by side take less room, and later sums add a customer's months in order.
    clean = per_key.filter("_same").select(*cols).sortWithinPartitions(*keys)
    conflicting = keep(rows_of(typed, per_key.filter("not _same").select(*keys), keys))
    versions = conflicting.distinct().agg(F.count(F.lit(1)).alias("_versions"))
    counts = per_key.agg(F.sum("_rows").cast("long").alias("total_rows"), F.count_if("_same").alias("_single"),
                         F.count(F.lit(1)).cast("long").alias("distinct_keys")).crossJoin(versions).select(
        "total_rows", (F.col("_single") + F.col("_versions")).alias("distinct_rows"), "distinct_keys")
    return clean, conflicting, counts


# Tasks over which the rows of one conflicting key are spread.
KEY_PARTS = 64


def rows_of(rows: DataFrame, picked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All rows with the picked keys, copies included; no key lands whole in one task."""
    parts = F.explode(F.sequence(F.lit(0), F.lit(KEY_PARTS - 1))).alias("_part")
    spread = rows.withColumn("_part", F.pmod(F.monotonically_increasing_id(), F.lit(KEY_PARTS)).cast("int"))
    return spread.join(picked.select(*keys, parts), [*keys, "_part"], "left_semi").select(*rows.columns)


def _report(table: str, counts: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Long report: one (table_name, metric, value) row per measure."""
    total = F.coalesce(F.col("total_rows"), F.lit(0))
    c = counts.select(F.lit(table).alias("table_name"), F.explode(F.array(
        F.struct(F.lit("total_rows").alias("metric"), total.alias("value")),
        F.struct(F.lit("surplus_full_rows").alias("metric"),
                 (total - F.coalesce(F.col("distinct_rows"), F.lit(0))).alias("value")),
        F.struct(F.lit("surplus_key_rows").alias("metric"),
                 (total - F.col("distinct_keys")).alias("value")),
    )).alias("m")).select("table_name", "m.metric", F.col("m.value").cast("long").alias("value"))
    q = quarantined.agg(F.count(F.lit(1)).cast("long").alias("value")).select(
        F.lit(table).alias("table_name"), F.lit("quarantined_rows").alias("metric"), "value")
    return c.unionByName(q)


def ingest_client(raw: DataFrame, keep: Callable[[DataFrame], DataFrame] = _as_is) -> Ingested:
    typed = type_client(raw)
    clean, conflicting, counts = collapse_versions(typed, [spec.ID], keep)
    quarantine = conflicting.withColumn("reason", F.lit("conflicting versions"))
    return Ingested(clean, quarantine, _report("client_data", counts, quarantine))


def ingest_price(raw: DataFrame, keep: Callable[[DataFrame], DataFrame] = _as_is) -> Ingested:
    typed = type_price(raw)
    dated = typed.filter(F.col("price_date").isNotNull())
    clean, conflicting, counts = collapse_versions(dated, ["id", "price_date"], keep)
    quarantine = (typed.filter(F.col("price_date").isNull())
                  .withColumn("reason", F.lit("no valid date"))
                  .unionByName(conflicting.withColumn("reason", F.lit("conflicting versions"))))
    return Ingested(clean, quarantine, _report("price_data", counts, quarantine))


_CLEAN: dict[tuple, str] = {}


def _written_once(spark: SparkSession, source_dir: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Reads the clean table that this application wrote; writes it first if there is none or the raw table changed."""
    key = (spark.sparkContext.applicationId, source_dir, name, tables.source_signature(spark, source_dir, [name]))
    if key not in _CLEAN:
        path = f"{job_folder(spark, source_dir, 'clean')}/{name}/{uuid.uuid4().hex}"
        build().write.parquet(path)
        _CLEAN[key] = path
    return spark.read.parquet(_CLEAN[key])


def clean_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed customers, one row per id, conflicting ids left out; ingested once per application."""
    return _written_once(spark, source_dir, "client_data",
                         lambda: ingest_client(tables.read_client_raw(spark, source_dir)).clean)


def clean_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed price rows, one per (id, price_date), undated and conflicting rows left out; ingested once."""
    return _written_once(spark, source_dir, "price_data",
                         lambda: ingest_price(tables.read_price_raw(spark, source_dir)).clean)


def write_ingested(result: Ingested, out_dir: str) -> None:
    """Writes the clean table, the quarantine and the report, replacing earlier output."""
    result.clean.write.mode("overwrite").parquet(f"{out_dir}/clean")
    result.quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    result.report.write.mode("overwrite").parquet(f"{out_dir}/report")
