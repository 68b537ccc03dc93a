"""Exporting the analysis and evaluation result tables as CSV report folders.

Every report is computed once (checkpointed), written as UTF-8 CSV with a header
row, replacing earlier output, and read back with the report's own column types.
The read-back must give the same rows; nested columns travel as JSON text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from retentio.plans import data_jobs, evaluation
from retentio.session import job_folder, materialize

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "dataset_overview": data_jobs.dataset_overview,
    "label_distribution": data_jobs.label_distribution,
    "null_profile": data_jobs.null_profile,
    "raw_tenure_churn_summary": data_jobs.raw_tenure_churn_summary,
    "raw_margin_churn_summary": data_jobs.raw_margin_churn_summary,
    "raw_gas_churn_summary": data_jobs.raw_gas_churn_summary,
    "feature_churn_profile": data_jobs.feature_churn_profile,
    "risk_segment_matrix": data_jobs.risk_segment_matrix,
    "peer_reference": data_jobs.peer_reference,
    "model_leaderboard": evaluation.model_leaderboard,
    "campaign_capacity": evaluation.campaign_capacity,
    "confusion_matrix": evaluation.confusion_matrix,
    "pr_curve": evaluation.pr_curve,
    "roc_curve": evaluation.roc_curve,
    "holdout_scorecard": evaluation.holdout_scorecard,
}

# RFC 4180 style: header row, fields quoted with '"', a quote inside doubled; a null is
# written as \N so that it stays apart from empty text.
_CSV = {"header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"', "nullValue": "\\N"}

_NESTED = (T.ArrayType, T.MapType, T.StructType)


def _flat_text(df: DataFrame) -> tuple[DataFrame, T.StructType]:
    """Nested columns as JSON text, and the schema to read the CSV back with."""
    cols, fields = [], []
    for f in df.schema.fields:
        if isinstance(f.dataType, _NESTED):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
            fields.append(T.StructField(f.name, T.StringType(), True))
        else:
            cols.append(F.col(f.name))
            fields.append(T.StructField(f.name, f.dataType, True))
    return df.select(*cols), T.StructType(fields)


def _restore(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.from_json(F.col(f.name), f.dataType).alias(f.name)
                       if isinstance(f.dataType, _NESTED) else F.col(f.name)
                       for f in schema.fields])


def _same_rows(a: DataFrame, b: DataFrame, rel_tol: float) -> bool:
    """Equal as multisets; doubles equal within ``rel_tol`` relative difference."""
    if a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty():
        return True
    doubles = [f.name for f in a.schema.fields
               if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    if not doubles:
        return False
    others = [c for c in a.columns if c not in doubles]
    key = F.struct(*[F.col(c) for c in others]) if others else F.lit(0)
    n = F.row_number().over(
        Window.partitionBy(key).orderBy(*[F.col(c) for c in doubles]))
    left = a.withColumn("_n", n)
    right = b.select(*[F.col(c).alias(f"_r_{c}") for c in a.columns]).withColumn(
        "_n", F.row_number().over(
            Window.partitionBy(F.struct(*[F.col(f"_r_{c}") for c in others]) if others else F.lit(0))
            .orderBy(*[F.col(f"_r_{c}") for c in doubles])))
    cond = [F.col("_n") == F.col("_n_r")] + [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in others]
    joined = left.join(right.withColumnRenamed("_n", "_n_r"), cond, "full_outer")
    bad = F.lit(False)
    for c in doubles:
        x, y = F.col(c), F.col(f"_r_{c}")
        close = (x.eqNullSafe(y) | (F.abs(x - y) <= F.lit(rel_tol) * F.greatest(F.abs(x), F.abs(y))))
        bad = bad | ~F.coalesce(close, F.lit(False))
    return joined.filter(bad | F.col("_n").isNull() | F.col("_n_r").isNull()).isEmpty()


def write_report(df: DataFrame, path: str, rel_tol: float = 1e-12) -> tuple[int, int, bool]:
    """Writes one report as CSV with a header and checks that it reads back unchanged.

    Returns (row_count, column_count, read_back_equal).
    """
    spark = df.sparkSession
    kept = materialize(df)
    flat, read_schema = _flat_text(kept)
    (flat.write.mode("overwrite").options(**_CSV).csv(path))
    back = _restore(spark.read.schema(read_schema).options(**_CSV)
                    .option("multiLine", True).option("mode", "FAILFAST").csv(path),
                    kept.schema)
    return kept.count(), len(kept.columns), _same_rows(kept, back, rel_tol)


def export_reports(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Writes every report under ``out_dir/<report_name>`` and returns one row per report."""
    rows = []
    for name, build in REPORTS.items():
        count, width, equal = write_report(build(spark, source_dir), f"{out_dir}/{name}")
        rows.append((name, count, width, equal))
    return spark.createDataFrame(
        rows, "report_name string, row_count bigint, column_count int, read_back_equal boolean")


def export_report_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return export_reports(spark, source_dir, job_folder(spark, source_dir, "reports"))
