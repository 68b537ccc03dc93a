"""Jobs over the raw and model tables: ingestion, quality checks, history and profiles.

Every function takes ``(spark, source_dir)``, reads the tables it needs from that
folder and returns a DataFrame. Jobs that must leave files behind write them below
the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio import spec
from retentio.operators import approx, features, history, profile, quality
from retentio.plans import model_table as mt
from retentio.session import job_folder, materialize
from retentio.sources import ingest, tables


# ------------------------------------------------------------------ ingestion

def ingest_client_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, de-duplicated customers; writes the table, the quarantine and the report."""
    result = ingest.ingest_client(tables.read_client_raw(spark, source_dir), materialize)
    out = job_folder(spark, source_dir, "ingest_client_data")
    ingest.write_ingested(result, out)
    return spark.read.parquet(f"{out}/clean").select(*[n for n, _ in spec.CLIENT_RAW_COLUMNS])


def ingest_price_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, de-duplicated price rows; writes the table, the quarantine and the report."""
    result = ingest.ingest_price(tables.read_price_raw(spark, source_dir), materialize)
    out = job_folder(spark, source_dir, "ingest_price_data")
    ingest.write_ingested(result, out)
    return spark.read.parquet(f"{out}/clean").select(*[n for n, _ in spec.PRICE_RAW_COLUMNS])


def ingest_csv_exports(spark: SparkSession, export_dir: str) -> DataFrame:
    """Loads ``client_data.csv`` and ``price_data.csv`` (files or folders of them) below ``export_dir``.

    Writes both typed tables with their quarantines and reports, and returns the
    customers. A column missing in either file fails the job before anything is written.
    """
    clients = tables.read_client_raw(spark, export_dir, "csv")
    prices = tables.read_price_raw(spark, export_dir, "csv")
    out = job_folder(spark, export_dir, "ingest_csv_exports")
    ingest.write_ingested(ingest.ingest_client(clients, materialize), f"{out}/client_data")
    ingest.write_ingested(ingest.ingest_price(prices, materialize), f"{out}/price_data")
    return spark.read.parquet(f"{out}/client_data/clean").select(*[n for n, _ in spec.CLIENT_RAW_COLUMNS])


# ------------------------------------------------------------------ quality

def key_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.key_duplicates(tables.read_client_raw(spark, source_dir),
                                  tables.read_price_raw(spark, source_dir))


def range_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.range_rules(tables.read_client_raw(spark, source_dir),
                               tables.read_price_raw(spark, source_dir))


def log_domain_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.log_domain_check(ingest.clean_clients(spark, source_dir))


def leakage_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.leakage_audit(ingest.clean_clients(spark, source_dir),
                                 ingest.clean_prices(spark, source_dir))


def key_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.key_overlap(tables.read_client_raw(spark, source_dir),
                               tables.read_price_raw(spark, source_dir))


def missing_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.missing_history(ingest.clean_clients(spark, source_dir),
                                   ingest.clean_prices(spark, source_dir))


def semantic_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.semantic_missing(tables.read_client_raw(spark, source_dir))


def near_equal_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    train = (mt.baseline_model_table(spark, source_dir)
             .filter(F.col(spec.SPLIT) == "train").select(spec.ID))
    typed = ingest.clean_clients(spark, source_dir)
    return quality.near_equal_columns(train.join(typed, spec.ID, "inner"),
                                      "margin_gross_pow_ele", "margin_net_pow_ele")


def duplicate_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_columns(mt.train_rows(spark, source_dir), spec.MODEL_FEATURES)


# ------------------------------------------------------------------ history

def point_in_time_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.point_in_time_filter(ingest.clean_prices(spark, source_dir))


def customer_price_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.customer_price_features(ingest.clean_prices(spark, source_dir))


def price_trend_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.price_trend_features(ingest.clean_prices(spark, source_dir))


def exposure_ratios(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.exposure_ratios(ingest.clean_clients(spark, source_dir))


def history_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.history_completeness(ingest.clean_prices(spark, source_dir),
                                        ingest.clean_clients(spark, source_dir))


def monthly_median_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.monthly_median_prices(ingest.clean_prices(spark, source_dir),
                                         ingest.clean_clients(spark, source_dir))


def channel_monthly_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.channel_monthly_prices(ingest.clean_prices(spark, source_dir),
                                          ingest.clean_clients(spark, source_dir))


# ------------------------------------------------------------------ model tables

def build_baseline_model_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return mt.baseline_model_table(spark, source_dir)


def build_contract_date_model_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return mt.contract_date_model_table(spark, source_dir)


def split_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return mt.split_price_history(spark, source_dir)


def split_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checks the contract-date table's train/test split against the customers that
    should reach it: every cleaned customer with price history before R."""
    clients = ingest.clean_clients(spark, source_dir)
    prices = ingest.clean_prices(spark, source_dir)
    expected = clients.select(spec.ID).join(
        quality.missing_history(clients, prices).select(spec.ID), spec.ID, "left_anti")
    table = mt.contract_date_model_table(spark, source_dir)
    return quality.split_integrity(table, expected, spec.NUMERIC_FEATURES)


def stage_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """The baseline table and the contract-date table built on it hold the same
    customers with the same labels."""
    return quality.stage_reconciliation(mt.baseline_model_table(spark, source_dir),
                                        mt.contract_date_model_table(spark, source_dir))


def training_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every violation of the training input contract on the train split."""
    return quality.training_contract(mt.train_rows(spark, source_dir), spec.MODEL_FEATURES)


# ------------------------------------------------------------------ overview and profiles

def dataset_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.dataset_overview(
        spark.read.parquet(tables.table_path(source_dir, "client_data")),
        spark.read.parquet(tables.table_path(source_dir, "price_data")),
        ingest.clean_clients(spark, source_dir), mt.baseline_model_table(spark, source_dir))


def feature_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label, group, type, missing share and range of the profiled features over all customers."""
    return profile.feature_catalog(mt.contract_date_model_table(spark, source_dir))


def label_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.label_distribution(mt.baseline_model_table(spark, source_dir))


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.null_profile(mt.contract_date_model_table(spark, source_dir))


def numeric_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.numeric_summary(ingest.clean_clients(spark, source_dir),
                                   spec.NUMERIC_CLIENT_COLUMNS)


def iqr_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.iqr_outliers(ingest.clean_clients(spark, source_dir),
                                spec.NUMERIC_CLIENT_COLUMNS)


def raw_tenure_churn_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.raw_tenure_churn_summary(ingest.clean_clients(spark, source_dir))


def raw_margin_churn_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.raw_margin_churn_summary(ingest.clean_clients(spark, source_dir))


def raw_gas_churn_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.raw_gas_churn_summary(ingest.clean_clients(spark, source_dir))


def peer_reference(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.peer_reference(mt.train_rows(spark, source_dir))


def class_contrast(spark: SparkSession, source_dir: str) -> DataFrame:
    train = mt.train_rows(spark, source_dir).drop(spec.ID, spec.SPLIT)
    return profile.class_contrast(train)


def rate_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.rate_by_category(mt.train_rows(spark, source_dir))


def rate_by_band(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.rate_by_band(mt.train_rows(spark, source_dir))


def rate_by_quantile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.rate_by_quantile(mt.train_rows(spark, source_dir))


def feature_churn_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    train = mt.train_rows(spark, source_dir)
    return profile.feature_churn_profile(profile.rate_by_category(train),
                                         profile.rate_by_band(train),
                                         profile.rate_by_quantile(train))


def risk_segment_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.risk_segment_matrix(mt.train_rows(spark, source_dir))


def segment_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.segment_pivot(risk_segment_matrix(spark, source_dir))


def extreme_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    train = mt.train_rows(spark, source_dir)
    base_rate = train.agg(F.avg(F.col(spec.LABEL).cast("double"))).first()[0] or 0.0
    return profile.extreme_segments(feature_churn_profile(spark, source_dir), base_rate)


def frequency_relabel(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.frequency_relabel(mt.train_rows(spark, source_dir))


def labelled_churn_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rates of the categorical features under readable labels."""
    return profile.labelled_churn_profile(mt.train_rows(spark, source_dir))


def spearman_to_target(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.spearman_to_target(mt.train_rows(spark, source_dir).drop(spec.ID, spec.SPLIT))


def spearman_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.spearman_pairs(mt.train_rows(spark, source_dir).drop(spec.ID, spec.SPLIT))


def price_change_churn_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    train = mt.baseline_model_table(spark, source_dir).filter(F.col(spec.SPLIT) == "train")
    return profile.price_change_churn_profile(train)


def segment_score_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    table = mt.contract_date_model_table(spark, source_dir).select(
        spec.ID, "contract_tenure_days", "days_until_contract_end")
    holdout = tables.read_holdout_scores(spark, source_dir)
    return profile.segment_score_profile(holdout.join(table, spec.ID, "inner"))


# ------------------------------------------------------------------ approximate aggregates

def approx_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_distinct_ids(tables.read_client_raw(spark, source_dir),
                                      tables.read_price_raw(spark, source_dir))


def approx_monthly_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_quantiles(ingest.clean_prices(spark, source_dir), ["price_date"],
                                   "price_off_peak_var", {"q25": 0.25, "q50": 0.5, "q75": 0.75})


def approx_numeric_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_column_percentiles(ingest.clean_clients(spark, source_dir),
                                            spec.NUMERIC_CLIENT_COLUMNS)


def approx_top10_cutoff(spark: SparkSession, source_dir: str) -> DataFrame:
    holdout = tables.read_holdout_scores(spark, source_dir)
    return approx.approx_quantiles(holdout, [], "predicted_probability", {"cutoff": 0.9})
