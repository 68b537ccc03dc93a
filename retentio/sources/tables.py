"""Reading the raw input tables with declared schemas.

Schemas are declared, never inferred. A file that lacks a required column fails
the job before anything is written; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio import spec


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns the job requires."""


def table_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


SCORED_TABLES = ("client_data", "price_data", "oof_scores", "holdout_scores")


def source_signature(spark: SparkSession, source_dir: str, names: Sequence[str] = ("client_data", "price_data")) -> tuple:
    """Changes whenever one of the named tables does. Spark lists the files without reading them."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        [table_path(source_dir, name) for name in names]).select("path", "length", "modificationTime")
    return tuple(files.agg(F.count("*"), F.sum("length"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first())


def require_columns(df: DataFrame, required: Sequence[str], what: str) -> None:
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")


# Header row, quoted fields that may hold line breaks, a quote inside doubled; no white space is cut.
CSV = {"header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"', "multiLine": "true",
       "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# Fields that exports write for a missing value.
NULL_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
               "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]


def _from_text(name: str, typ: str) -> Column:
    c = F.col(name)
    if name == spec.ID:
        return c
    c = F.when(~c.isin(*NULL_TOKENS), c)
    if typ == "string":
        return c
    number = c.try_cast("double")
    return number if typ == "double" else F.when(number == F.floor(number), number).try_cast(typ)


def read_declared(spark: SparkSession, path: str, columns: Sequence[tuple[str, str]],
                  fmt: str = "parquet", what: str | None = None) -> DataFrame:
    """Reads ``path`` and returns exactly ``columns`` with their declared types.

    Parquet columns are cast to the declared type. CSV is read as text, found by column
    name: a field of ``NULL_TOKENS`` is null except in the id, all other text stays as it
    is, and numbers are converted so that 3 and 3.0 both give 3 and an unreadable one null.
    """
    names = [n for n, _ in columns]
    if fmt == "parquet":
        df = spark.read.parquet(path)
        require_columns(df, names, what or path)
        return df.select(*[F.col(n).cast(t).alias(n) for n, t in columns])
    if fmt == "csv":
        df = spark.read.options(**CSV).csv(path)
        require_columns(df, names, what or path)
        return df.select(*[_from_text(n, t).alias(n) for n, t in columns])
    raise ValueError(f"unsupported format {fmt!r}")


def read_client_raw(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_declared(spark, table_path(source_dir, "client_data", fmt),
                         spec.CLIENT_RAW_COLUMNS, fmt, "client_data")


def read_price_raw(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_declared(spark, table_path(source_dir, "price_data", fmt),
                         spec.PRICE_RAW_COLUMNS, fmt, "price_data")


def read_oof_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_declared(spark, table_path(source_dir, "oof_scores"), spec.OOF_COLUMNS,
                         what="oof_scores")


def read_holdout_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_declared(spark, table_path(source_dir, "holdout_scores"), spec.HOLDOUT_COLUMNS,
                         what="holdout_scores")
