"""Jobs that turn the raw customer and price tables into the model tables.

* The baseline table holds 25 features per clean customer with price history
  before the reference date, and a seeded, stratified train/test split.
* The contract-date table adds 12 date features, giving the 37-feature table used
  for training and scoring.

Each job writes its table partitioned by split below the session's shared folder
(``spark.checkpoint.dir``) and returns the table read back, so later steps start
from a short lineage. Reruns overwrite, and give the same table, because every
step is deterministic (the split is a seeded hash rank).
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio import spec
from retentio.operators import features, history, quality, splits
from retentio.session import job_folder
from retentio.sources import ingest, tables

BASELINE_COLUMNS = [spec.ID, spec.SPLIT, *spec.BASELINE_FEATURES, spec.LABEL]
CONTRACT_DATE_COLUMNS = [spec.ID, spec.SPLIT, *spec.MODEL_FEATURES, spec.LABEL]


class StageCheckError(RuntimeError):
    """Raised when a model-table stage fails one of its checks."""


@dataclass
class BaselineBuild:
    table: DataFrame
    missing_history: DataFrame


def build_baseline(clients: DataFrame, prices: DataFrame,
                   tf: spec.Timeframe = spec.DEFAULT_TIMEFRAME, seed: int = 42,
                   test_share: str = "0.2", keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> BaselineBuild:
    """Lazily builds the baseline table from ingested customers and prices.

    ``keep`` is applied to the customers' price features, which the table, its split and
    the customers without history all read, so that a job can write them once.
    """
    price_feats = keep(history.customer_price_features(prices, tf))
    joined = clients.join(price_feats, spec.ID, "inner")
    rows = joined.select(spec.ID, *features.baseline_columns(tf), spec.LABEL)
    split = splits.stratified_split(rows.select(spec.ID, spec.LABEL), seed, test_share)
    table = (rows.join(split.select(spec.ID, spec.SPLIT), spec.ID, "inner")
             .select(*BASELINE_COLUMNS))
    missing = clients.join(price_feats, spec.ID, "left_anti").select(spec.ID, spec.LABEL)
    return BaselineBuild(table, missing)


def attach_contract_dates(baseline: DataFrame, clients: DataFrame,
                          tf: spec.Timeframe = spec.DEFAULT_TIMEFRAME) -> DataFrame:
    """Adds the 12 contract-date features; stale copies of them are dropped first, so a
    rerun over an already extended table replaces them."""
    base = baseline.drop(*[c for c in spec.CONTRACT_DATE_FEATURES if c in baseline.columns])
    dates = clients.select(spec.ID, *features.contract_date_columns(tf))
    return base.join(dates, spec.ID, "left").select(*CONTRACT_DATE_COLUMNS)


_BUILT: dict[tuple, str] = {}


def _read_table(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


def check_split(table: DataFrame, expected: DataFrame) -> None:
    """Fails unless the table holds each expected customer exactly once, in train or in test."""
    report = quality.split_integrity(table, expected, [f for f in spec.NUMERIC_FEATURES if f in table.columns]).first()
    if not report["valid"]:
        raise StageCheckError(f"split integrity failed: {report.asDict()}")


def _timeframe_name(tf: spec.Timeframe) -> str:
    """A folder name for one timeframe, so that tables of several can stand side by side."""
    return hashlib.sha1(repr(tf).encode()).hexdigest()[:12]


def baseline_model_table(spark: SparkSession, source_dir: str,
                         tf: spec.Timeframe = spec.DEFAULT_TIMEFRAME) -> DataFrame:
    """Builds, checks and writes the baseline table; returns it read back.

    Side outputs next to it: price features, customers without history before R, and the
    gross-versus-net margin closeness share on train.
    """
    key = (spark.sparkContext.applicationId, source_dir, "baseline", tf, tables.source_signature(spark, source_dir))
    out = job_folder(spark, source_dir, f"baseline_model_table/{_timeframe_name(tf)}")
    if key in _BUILT:
        return _read_table(spark, _BUILT[key], BASELINE_COLUMNS)
    clients = ingest.clean_clients(spark, source_dir)
    prices = ingest.clean_prices(spark, source_dir)

    def written(price_features: DataFrame) -> DataFrame:
        price_features.write.mode("overwrite").parquet(f"{out}/price_features")
        return spark.read.parquet(f"{out}/price_features")

    built = build_baseline(clients, prices, tf, keep=written)
    built.table.write.mode("overwrite").partitionBy(spec.SPLIT).parquet(f"{out}/table")
    table = _read_table(spark, f"{out}/table", BASELINE_COLUMNS)
    built.missing_history.write.mode("overwrite").parquet(f"{out}/missing_history")
    missing = spark.read.parquet(f"{out}/missing_history")
    check_split(table, clients.join(missing, spec.ID, "left_anti"))
    train = table.filter(F.col(spec.SPLIT) == "train").select(spec.ID)
    quality.near_equal_columns(train.join(clients, spec.ID, "inner"),
                               "margin_gross_pow_ele", "margin_net_pow_ele") \
        .write.mode("overwrite").parquet(f"{out}/margin_closeness")
    _BUILT[key] = f"{out}/table"
    return table


def contract_date_model_table(spark: SparkSession, source_dir: str,
                              tf: spec.Timeframe = spec.DEFAULT_TIMEFRAME) -> DataFrame:
    """Builds the 37-feature table on top of the baseline table, checks it, writes it
    partitioned by split and returns it read back."""
    key = (spark.sparkContext.applicationId, source_dir, "contract_date", tf,
           tables.source_signature(spark, source_dir))
    out = job_folder(spark, source_dir, f"contract_date_model_table/{_timeframe_name(tf)}")
    if key in _BUILT:
        return _read_table(spark, _BUILT[key], CONTRACT_DATE_COLUMNS)
    baseline = baseline_model_table(spark, source_dir, tf)
    clients = ingest.clean_clients(spark, source_dir)
    extended = attach_contract_dates(baseline, clients, tf)
    extended.write.mode("overwrite").partitionBy(spec.SPLIT).parquet(f"{out}/table")
    table = _read_table(spark, f"{out}/table", CONTRACT_DATE_COLUMNS)
    recon = quality.stage_reconciliation(baseline, table).first()
    if not recon["consistent"]:
        raise StageCheckError(f"contract-date table does not match the baseline: {recon.asDict()}")
    empty = table.agg(F.count_if(F.coalesce(*[F.col(c).cast("double") for c in
                                              spec.CONTRACT_DATE_FEATURES]).isNull())
                      .alias("n")).first()["n"]
    if empty:
        raise StageCheckError(f"{empty} rows have no contract-date feature at all")
    _BUILT[key] = f"{out}/table"
    return table


def train_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train split of the 37-feature table."""
    return (contract_date_model_table(spark, source_dir)
            .filter(F.col(spec.SPLIT) == "train"))


def split_price_history(spark: SparkSession, source_dir: str,
                        tf: spec.Timeframe = spec.DEFAULT_TIMEFRAME) -> DataFrame:
    """Price rows before R of model-table customers, tagged with the customer's split
    and written partitioned by split."""
    table = baseline_model_table(spark, source_dir, tf)
    prices = history.before_reference(ingest.clean_prices(spark, source_dir), tf)
    out = (prices.join(table.select(spec.ID, spec.SPLIT), spec.ID, "inner")
           .select(spec.ID, "price_date", spec.SPLIT, *spec.PRICE_COLUMNS))
    path = f"{job_folder(spark, source_dir, 'split_price_history')}/table"
    out.write.mode("overwrite").partitionBy(spec.SPLIT).parquet(path)
    return spark.read.parquet(path).select(spec.ID, "price_date", spec.SPLIT, *spec.PRICE_COLUMNS)
