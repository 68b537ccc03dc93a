"""Jobs over the stored out-of-fold and holdout scores: model comparison, the frozen
threshold, holdout evaluation, campaign depth tables and risk tiers.

Per-model results are small (one row per model), so the champion and its frozen
threshold are read back to the driver as two numbers; everything per customer stays
distributed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio import spec
from retentio.operators import metrics, profile, quality, scoring
from retentio.plans import model_table as mt
from retentio.session import job_folder
from retentio.sources import ingest, tables


class StoreValidationError(RuntimeError):
    """Raised when stored scores fail validation."""


@dataclass(frozen=True)
class Champion:
    model: str
    threshold: float


def _oof(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.read_oof_scores(spark, source_dir)


def _holdout(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.read_holdout_scores(spark, source_dir)


def _points(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.curve_points(_oof(spark, source_dir))


def threshold_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.threshold_curve(_points(spark, source_dir))


def average_precision(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.ranking_areas(_points(spark, source_dir))


def best_f1_threshold(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.best_threshold(_points(spark, source_dir)).select(
        "model", "threshold", "precision", "recall", "f1")


def top_k_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.top_k_metrics(_points(spark, source_dir))


def oof_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.oof_scorecard(_oof(spark, source_dir))


def fold_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.fold_scorecard(_oof(spark, source_dir))


def f_beta_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.f_beta_scorecard(_oof(spark, source_dir), beta=2.0)


def model_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.model_leaderboard(oof_scorecard(spark, source_dir))


def validate_prediction_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.validate_prediction_store(_oof(spark, source_dir))


def same_population(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.same_population(_oof(spark, source_dir))


def pr_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.pr_curve(_points(spark, source_dir))


def roc_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.roc_curve(_points(spark, source_dir))


def score_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.score_histogram(_oof(spark, source_dir))


def champion_from_leaderboard(board: DataFrame) -> Champion:
    row = board.filter(F.col("selection_rank") == 1).select("model", "f1_threshold").first()
    if row is None:
        raise StoreValidationError("no candidate model to select")
    return Champion(row["model"], float(row["f1_threshold"]))


def select_champion_from(scores: DataFrame) -> tuple[DataFrame, Champion]:
    """Validates the store, ranks the models and freezes the champion's threshold."""
    checks = quality.validate_prediction_store(scores).filter(
        (F.col("duplicate_ids") > 0) | (F.col("out_of_range") > 0)).collect()
    if checks:
        raise StoreValidationError(f"invalid stored scores: {[r.asDict() for r in checks]}")
    pop = quality.same_population(scores).filter(~F.col("same")).collect()
    if pop:
        raise StoreValidationError(f"models differ in population: {[r.asDict() for r in pop]}")
    board = metrics.model_leaderboard(metrics.oof_scorecard(scores))
    return board, champion_from_leaderboard(board)


def select_champion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the leaderboard and the champion record; returns the leaderboard read back."""
    board, champ = select_champion_from(_oof(spark, source_dir))
    out = job_folder(spark, source_dir, "select_champion")
    board.write.mode("overwrite").parquet(f"{out}/leaderboard")
    spark.createDataFrame([(champ.model, champ.threshold)], "model string, threshold double") \
        .write.mode("overwrite").json(f"{out}/champion")
    return spark.read.parquet(f"{out}/leaderboard")


def missed_churner_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the churners that the champion misses differ from those it catches, in each model feature."""
    _, champion = select_champion_from(_oof(spark, source_dir))
    churners = _oof(spark, source_dir).where((F.col("model") == champion.model) & (F.col("y_true") == 1)).select(
        spec.ID, (F.col("oof_proba") >= champion.threshold).alias("caught"))
    features = mt.contract_date_model_table(spark, source_dir).drop(spec.SPLIT, spec.LABEL)
    return profile.missed_churner_profile(churners.join(features, spec.ID), spec.NUMERIC_FEATURES, spec.CATEGORICAL_FEATURES)


def frozen_threshold(spark: SparkSession, source_dir: str) -> float:
    return champion_from_leaderboard(model_leaderboard(spark, source_dir)).threshold


def top10_cutoff(holdout: DataFrame) -> float:
    return metrics.score_quantile(holdout, 0.9, "predicted_probability")


def holdout_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.holdout_scorecard(_holdout(spark, source_dir),
                                     frozen_threshold(spark, source_dir))


def confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.confusion_matrix(_holdout(spark, source_dir),
                                    frozen_threshold(spark, source_dir))


def campaign_capacity(spark: SparkSession, source_dir: str) -> DataFrame:
    pts = metrics.curve_points(_holdout(spark, source_dir), [], "predicted_probability")
    return metrics.campaign_capacity(pts)


def campaign_value(spark: SparkSession, source_dir: str) -> DataFrame:
    holdout = _holdout(spark, source_dir)
    row = holdout.agg(F.count(F.lit(1)).alias("n"), F.sum("y_true").alias("p")).first()
    return metrics.campaign_value(campaign_capacity(spark, source_dir), int(row["p"] or 0),
                                  int(row["n"] or 0))


def capture_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.capture_curve(_holdout(spark, source_dir))


def score_calibration(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.calibration_deciles(_holdout(spark, source_dir))


def risk_percentile(spark: SparkSession, source_dir: str) -> DataFrame:
    holdout = _holdout(spark, source_dir)
    placed = scoring.reference_percentile(holdout.select(spec.ID, "predicted_probability"),
                                          holdout, "predicted_probability")
    return placed.select(spec.ID, F.col("predicted_probability").alias("score"), "percentile",
                         "top_percent")


def risk_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    holdout = _holdout(spark, source_dir)
    return scoring.risk_tiers(holdout, frozen_threshold(spark, source_dir), top10_cutoff(holdout))


def tier_outcome_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return scoring.tier_outcome_summary(risk_tiers(spark, source_dir), _holdout(spark, source_dir))


def campaign_contact_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    return scoring.contact_schedule(risk_tiers(spark, source_dir),
                                    ingest.clean_clients(spark, source_dir))
