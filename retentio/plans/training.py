"""Jobs that prepare features, train and compare model families, publish the
champion and score, tier and explain whole customer tables.

Training reads the 37-feature table that the model-table job wrote. Each family is
tuned inside every outer fold and once on all training customers: all drawn settings
are compared on inner folds, a Spark task per fit, and the best are refitted.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio import spec
from retentio.modeling import explain, learners, prep, search
from retentio.modeling.families import (BOOSTED_DEEP, BOOSTED_SHALLOW, FAMILIES, LOGISTIC_REGRESSION,
                                        RANDOM_FOREST, Family)
from retentio.operators import metrics, quality, scoring, splits
from retentio.operators.ordering import exact_quantiles
from retentio.operators.profile import long_values
from retentio.plans import evaluation
from retentio.plans import model_table as mt
from retentio.session import job_folder
from retentio.sources import tables

OUTER_FOLDS = range(1, 6)
# Seeds of the searches that leave out each outer fold, and of the one on all rows.
SEEDS = {f: 42 + f for f in OUTER_FOLDS} | {search.FINAL: 1042}


class FeatureMismatchError(ValueError):
    """Raised when an input's features differ from the published bundle's."""


def _train(spark: SparkSession, source_dir: str) -> DataFrame:
    return mt.train_rows(spark, source_dir).drop(spec.SPLIT)


# ------------------------------------------------------------------ splits and rebalancing

def stratified_split(spark: SparkSession, source_dir: str) -> DataFrame:
    customers = mt.baseline_model_table(spark, source_dir).select(spec.ID, spec.LABEL)
    return splits.stratified_split(customers, seed=42).select(spec.ID, spec.LABEL, spec.SPLIT)


def stratified_folds(spark: SparkSession, source_dir: str) -> DataFrame:
    train = _train(spark, source_dir).select(spec.ID, spec.LABEL)
    return splits.stratified_folds(train, k=5, seed=42).select(spec.ID, spec.LABEL, "fold")


def class_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    return splits.class_weights(_train(spark, source_dir).select(spec.ID, spec.LABEL)).select(
        spec.ID, spec.LABEL, "weight")


def oversample_minority(spark: SparkSession, source_dir: str) -> DataFrame:
    return splits.oversample_minority(_train(spark, source_dir).select(spec.ID, spec.LABEL))


def undersample_majority(spark: SparkSession, source_dir: str) -> DataFrame:
    return splits.undersample_majority(_train(spark, source_dir).select(spec.ID, spec.LABEL))


# ------------------------------------------------------------------ feature preparation

def median_impute(spark: SparkSession, source_dir: str) -> DataFrame:
    table = mt.contract_date_model_table(spark, source_dir)
    train = table.filter(F.col(spec.SPLIT) == "train")
    return prep.median_impute_long(table, train)


def standard_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    table = mt.contract_date_model_table(spark, source_dir)
    trained = F.col(spec.SPLIT) == "train"
    return prep.standard_scale_long(prep.median_impute_long(table, table.filter(trained), keep=[spec.SPLIT]), trained)


def one_hot_encode(spark: SparkSession, source_dir: str) -> DataFrame:
    table = mt.contract_date_model_table(spark, source_dir)
    return prep.one_hot_long(table, table.filter(F.col(spec.SPLIT) == "train"))


# ------------------------------------------------------------------ training

def check_training_input(train: DataFrame) -> None:
    """Fails with every violation of the training input contract at once."""
    report = quality.training_contract(train, spec.MODEL_FEATURES).first()
    if not report["valid"]:
        raise ValueError(f"training input fails its checks: {report.asDict()}")


_TRAINED: dict[tuple, dict] = {}


def _folds(train: DataFrame) -> DataFrame:
    return splits.stratified_folds(train, len(OUTER_FOLDS), 42)


def run_family(spark: SparkSession, source_dir: str, family: Family) -> dict:
    """Nested cross-validation plus the final seeded refit of one family.

    Writes every search's settings, the models, the out-of-fold scores, the fold report
    and the tuning record below the job folder, and returns that folder and the record.
    """
    key = (spark.sparkContext.applicationId, source_dir, family.name, tables.source_signature(spark, source_dir))
    if key in _TRAINED:
        return _TRAINED[key]
    train = _train(spark, source_dir)
    check_training_input(train)
    out = job_folder(spark, source_dir, f"train/{family.name}")
    folds, encoding = _folds(train), prep.encoding(train)
    rows = search.labelled_rows(folds, encoding)
    search.searched(spark, family, rows, SEEDS).write.mode("overwrite").parquet(f"{out}/search")
    best = {r["fold"]: r for r in spark.read.parquet(f"{out}/search").filter("rank = 1").collect()}
    search.fitted(spark, family, rows, {f: r["params"] for f, r in best.items()}, SEEDS) \
        .write.mode("overwrite").parquet(f"{out}/models")
    search.scored(folds, encoding, _models(spark, out), [spec.ID, "fold", spec.LABEL], "oof_proba").select(
        F.lit(family.name).alias("model"), spec.ID, "fold", F.col(spec.LABEL).cast("int").alias("y_true"),
        "oof_proba").write.mode("overwrite").parquet(f"{out}/oof")
    areas = metrics.ranking_areas(metrics.curve_points(spark.read.parquet(f"{out}/oof"), ["fold"]), ["fold"]).collect()
    report = [(r["fold"], best[r["fold"]]["mean_ap"], r["average_precision"], r["roc_auc"], best[r["fold"]]["params"])
              for r in areas]
    spark.createDataFrame(report, "fold int, inner_best_pr_auc double, outer_valid_pr_auc double, "
                          "outer_valid_roc_auc double, best_params string") \
        .write.mode("overwrite").parquet(f"{out}/folds")
    record = {"model": family.name, "best_params": best[search.FINAL]["params"],
              "best_inner_pr_auc": best[search.FINAL]["mean_ap"], "train_rows": train.count(),
              "feature_count": len(spec.MODEL_FEATURES), "numeric": encoding.numeric,
              "categories": encoding.categories}
    spark.createDataFrame([(json.dumps(record),)], "record string").write.mode("overwrite") \
        .text(f"{out}/tuning")
    _TRAINED[key] = {"out": out, "record": record}
    return _TRAINED[key]


def _models(spark: SparkSession, out: str) -> dict[int, bytes]:
    """The written models by the fold that they leave out."""
    return {r["fold"]: bytes(r["model"]) for r in spark.read.parquet(f"{out}/models").collect()}


def _oof(spark: SparkSession, source_dir: str, family: Family) -> DataFrame:
    out = run_family(spark, source_dir, family)["out"]
    return spark.read.parquet(f"{out}/oof").select(
        "model", spec.ID, F.col("fold").cast("int"), "y_true", "oof_proba")


def logistic_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    return _oof(spark, source_dir, LOGISTIC_REGRESSION)


def random_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    return _oof(spark, source_dir, RANDOM_FOREST)


def boosted_shallow(spark: SparkSession, source_dir: str) -> DataFrame:
    return _oof(spark, source_dir, BOOSTED_SHALLOW)


def boosted_deep(spark: SparkSession, source_dir: str) -> DataFrame:
    return _oof(spark, source_dir, BOOSTED_DEEP)


def prior_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Everyone scored with the train churn rate, with the shared folds attached."""
    train = _train(spark, source_dir).select(spec.ID, spec.LABEL)
    rate = train.agg(F.avg(F.col(spec.LABEL).cast("double"))).first()[0] or 0.0
    folds = splits.stratified_folds(train, 5, 42)
    return folds.select(F.lit("dummy").alias("model"), spec.ID, F.col("fold").cast("int"),
                        F.col(spec.LABEL).cast("int").alias("y_true"),
                        F.lit(float(rate)).alias("oof_proba"))


def random_search_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-draw settings and mean inner AP of the final boosted-deep search."""
    out = run_family(spark, source_dir, BOOSTED_DEEP)["out"]
    return (spark.read.parquet(f"{out}/search").filter(F.col("fold") == search.FINAL)
            .select("draw", "params", "mean_ap", "rank"))


def nested_cv_oof(spark: SparkSession, source_dir: str) -> DataFrame:
    out = run_family(spark, source_dir, BOOSTED_DEEP)["out"]
    return spark.read.parquet(f"{out}/folds")


def final_refit(spark: SparkSession, source_dir: str) -> DataFrame:
    rec = run_family(spark, source_dir, BOOSTED_DEEP)["record"]
    return spark.createDataFrame(
        [(rec["model"], rec["best_params"], rec["best_inner_pr_auc"], rec["train_rows"],
          rec["feature_count"])],
        "model string, best_params string, best_inner_pr_auc double, train_rows bigint, "
        "feature_count int")


def train_candidate_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """The baseline and the four families, each customer scored once by a fit without its fold."""
    out = prior_baseline(spark, source_dir)
    for family in (LOGISTIC_REGRESSION, RANDOM_FOREST, BOOSTED_SHALLOW, BOOSTED_DEEP):
        out = out.unionByName(_oof(spark, source_dir, family))
    return out


# ------------------------------------------------------------------ bundle and scoring

_BUNDLES: dict[tuple, dict] = {}


def publish_bundle(spark: SparkSession, source_dir: str) -> dict:
    """Saves the champion family's refitted model with its scoring metadata."""
    key = (spark.sparkContext.applicationId, source_dir, tables.source_signature(spark, source_dir, tables.SCORED_TABLES))
    if key in _BUNDLES:
        return _BUNDLES[key]
    holdout = tables.read_holdout_scores(spark, source_dir)
    _, champ = evaluation.select_champion_from(tables.read_oof_scores(spark, source_dir))
    out = job_folder(spark, source_dir, "bundle")
    _BUNDLES[key] = save_bundle(run_family(spark, source_dir, family_named(champ.model)), champ.threshold, holdout, out)
    return _BUNDLES[key]


def family_named(model: str) -> Family:
    if model not in FAMILIES:
        raise ValueError(f"no model family is called {model}; known are {sorted(FAMILIES)}")
    return FAMILIES[model]


def save_bundle(trained: dict, threshold: float, holdout: DataFrame, out: str) -> dict:
    """Saves a family's refitted model, the scores ``holdout`` it is placed among, and its metadata in ``out``."""
    spark = holdout.sparkSession
    areas = metrics.ranking_areas(metrics.curve_points(holdout, [], "predicted_probability").withColumn("_k", F.lit(0)), ["_k"]).first()
    spark.read.parquet(f"{trained['out']}/models").filter(F.col("fold") == search.FINAL) \
        .write.mode("overwrite").parquet(f"{out}/model")
    holdout.write.mode("overwrite").parquet(f"{out}/reference_scores")
    name = trained["record"]["model"]
    meta = {"model_name": name, "family": name, "threshold": threshold,
            "top10_cutoff": evaluation.top10_cutoff(holdout), "feature_count": len(spec.MODEL_FEATURES),
            "feature_names": list(spec.MODEL_FEATURES),
            "holdout_pr_auc": areas["average_precision"], "holdout_roc_auc": areas["roc_auc"],
            "numeric": trained["record"]["numeric"], "categories": trained["record"]["categories"]}
    spark.createDataFrame([(json.dumps(meta),)], "metadata string").write.mode("overwrite") \
        .text(f"{out}/metadata")
    return {"path": out, "meta": meta}


def load_bundle(spark: SparkSession, path: str) -> dict:
    meta = json.loads(spark.read.text(f"{path}/metadata").first()[0])
    return {"path": path, "meta": meta, "model": bytes(spark.read.parquet(f"{path}/model").first()["model"]),
            "encoding": prep.Encoding(tuple(meta["numeric"]), meta["categories"]),
            "reference": spark.read.parquet(f"{path}/reference_scores")}


def publish_scoring_bundle(spark: SparkSession, source_dir: str) -> DataFrame:
    meta = publish_bundle(spark, source_dir)["meta"]
    return spark.createDataFrame(
        [(meta["model_name"], meta["threshold"], meta["top10_cutoff"], meta["feature_count"],
          meta["feature_names"], meta["holdout_pr_auc"], meta["holdout_roc_auc"])],
        "model_name string, threshold double, top10_cutoff double, feature_count int, "
        "feature_names array<string>, holdout_pr_auc double, holdout_roc_auc double")


def check_features(df: DataFrame, names) -> None:
    present = [c for c in df.columns if c not in (spec.ID, spec.SPLIT, spec.LABEL)]
    missing = sorted(set(names) - set(present))
    extra = sorted(set(present) - set(names))
    if missing or extra:
        raise FeatureMismatchError(f"features differ from the bundle: missing {missing}, "
                                   f"extra {extra}")


def score_with_bundle(rows: DataFrame, bundle: dict) -> DataFrame:
    check_features(rows, bundle["meta"]["feature_names"])
    return search.scored(rows, bundle["encoding"], {search.FINAL: bundle["model"]}, [spec.ID])


def batch_score(spark: SparkSession, source_dir: str) -> DataFrame:
    bundle = load_bundle(spark, publish_bundle(spark, source_dir)["path"])
    rows = mt.contract_date_model_table(spark, source_dir).drop(spec.SPLIT, spec.LABEL)
    return score_with_bundle(rows, bundle)


def score_table(rows: DataFrame, bundle: dict) -> DataFrame:
    meta = bundle["meta"]
    scored = score_with_bundle(rows, bundle)
    placed = scoring.reference_percentile(scored, bundle["reference"], "score")
    return placed.select(spec.ID, F.col("score").alias("risk_score"), "percentile", "top_percent",
                         scoring.risk_group("score", meta["threshold"], meta["top10_cutoff"])
                         .alias("risk_group"))


def score_customer_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores every customer with the saved champion and writes the scored table."""
    bundle = load_bundle(spark, publish_bundle(spark, source_dir)["path"])
    rows = mt.contract_date_model_table(spark, source_dir).drop(spec.SPLIT, spec.LABEL)
    out = job_folder(spark, source_dir, "scored_customers")
    score_table(rows, bundle).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    bundle = load_bundle(spark, publish_bundle(spark, source_dir)["path"])
    return explain.importance(spark, bundle["model"], bundle["encoding"])


def explain_customer_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Additive per-feature log-odds contributions of the champion's score, per customer."""
    bundle = load_bundle(spark, publish_bundle(spark, source_dir)["path"])
    rows = mt.contract_date_model_table(spark, source_dir).drop(spec.SPLIT, spec.LABEL)
    check_features(rows, bundle["meta"]["feature_names"])
    return explain.rank_contributions(explain.contributions(rows, bundle["model"], bundle["encoding"]))


def risk_driver_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which features drive the champion's scores in each risk group, by Shapley values of all customers."""
    bundle = load_bundle(spark, publish_bundle(spark, source_dir)["path"])
    groups = score_customer_table(spark, source_dir).select(spec.ID, "risk_group")
    rows = mt.contract_date_model_table(spark, source_dir).drop(spec.SPLIT, spec.LABEL).join(groups, spec.ID)
    return explain.driver_summary(rows, bundle["model"], bundle["encoding"], "risk_group")


def scenario_scores(spark: SparkSession, source_dir: str, top_n: int = 6) -> DataFrame:
    """Re-scores all customers with each of the top numeric features moved to its training
    quartiles (inside the observed range), others held; gives the score change and the
    risk-group move."""
    bundle = load_bundle(spark, publish_bundle(spark, source_dir)["path"])
    meta = bundle["meta"]
    table = mt.contract_date_model_table(spark, source_dir)
    imp = feature_importance(spark, source_dir).filter(
        F.col("original_feature").isin(*spec.NUMERIC_FEATURES)).orderBy("rank").limit(top_n)
    chosen = [r["original_feature"] for r in imp.collect()]
    train = table.filter(F.col(spec.SPLIT) == "train")
    bounds = exact_quantiles(long_values(train, chosen), ["feature"], "value",
                             {"lo": 0.0, "q1": 0.25, "q3": 0.75, "hi": 1.0}).collect()
    settings = []
    for r in bounds:
        for name in ("q1", "q3"):
            v = min(max(r[name], r["lo"]), r["hi"])
            settings.append((r["feature"], f"set to {name}", float(v)))
    rows = table.drop(spec.SPLIT, spec.LABEL)
    base = score_with_bundle(rows, bundle).withColumnRenamed("score", "base_score")
    arr = F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(s).alias("scenario"),
                             F.lit(v).alias("new_value")) for f, s, v in settings])
    expanded = rows.withColumn("_s", F.explode(arr))
    for f in chosen:
        expanded = expanded.withColumn(f"_orig_{f}", F.col(f)).withColumn(
            f, F.when(F.col("_s.feature") == f, F.col("_s.new_value").cast(dict(rows.dtypes)[f]))
            .otherwise(F.col(f)))
    original = F.lit(None).cast("double")
    for f in chosen:
        original = F.when(F.col("_s.feature") == f, F.col(f"_orig_{f}").cast("double")).otherwise(original)
    keyed = expanded.withColumn("_feature", F.col("_s.feature")).withColumn(
        "_scenario", F.col("_s.scenario")).withColumn("_new", F.col("_s.new_value")) \
        .withColumn("_original", original)
    rescored = search.scored(keyed, bundle["encoding"], {search.FINAL: bundle["model"]},
                             [spec.ID, "_feature", "_scenario", "_new", "_original"], "new_score")
    t, c = meta["threshold"], meta["top10_cutoff"]
    out = rescored.join(base, spec.ID, "inner").select(
        spec.ID, F.col("_feature").alias("feature"), F.col("_scenario").alias("scenario"),
        F.col("_original").alias("original_value"), F.col("_new").alias("new_value"),
        "base_score", "new_score", (F.col("new_score") - F.col("base_score")).alias("score_change"),
        scoring.risk_group("base_score", t, c).alias("base_group"),
        scoring.risk_group("new_score", t, c).alias("new_group"))
    return out.withColumn("group_moved", F.col("base_group") != F.col("new_group"))


# Variant: its features, and how its training rows are balanced.
ABLATIONS = {
    "baseline_25": (spec.BASELINE_FEATURES, None),
    "contract_dates_37": (spec.MODEL_FEATURES, None),
    "class_weights": (spec.MODEL_FEATURES, "weights"),
    "oversample_minority": (spec.MODEL_FEATURES, "oversample"),
}


def fit_ablation(rows: search.LabelledRows, sources: list[str], variant: str, fold: int, params: dict) -> dict:
    """A boosted-deep model of one variant without one fold; balancing sees training rows only."""
    features, balance = ABLATIONS[variant]
    seen = np.flatnonzero(rows.fold != fold)
    if balance == "oversample":
        churned = rows.y[seen] == 1
        again = np.random.default_rng(fold).permutation(seen[churned])
        # Repeats the churners in turn until both classes have as many rows.
        seen = np.concatenate([seen[~churned], np.resize(again, int((~churned).sum()))])
    x = np.where(np.isin(sources, features), rows.x[seen], 0.0)
    weighted = {"class_weight": "balanced"} if balance == "weights" else {}
    return BOOSTED_DEEP.fit(params | weighted, x, rows.y[seen], SEEDS[fold])[0]


def ablation_study(spark: SparkSession, source_dir: str) -> DataFrame:
    """Out-of-fold scorecards of the boosted-deep family across feature sets and
    rebalancing on shared folds, with the settings that the family's search chose per fold."""
    tuned = spark.read.parquet(f"{run_family(spark, source_dir, BOOSTED_DEEP)['out']}/folds").collect()
    params = {r["fold"]: json.loads(r["best_params"]) for r in tuned}
    train = _train(spark, source_dir)
    folds, encoding = _folds(train), prep.encoding(train)
    rows, sources = search.labelled_rows(folds, encoding), encoding.sources
    out = job_folder(spark, source_dir, "ablation")

    def run(item):
        return *item, learners.as_bytes(fit_ablation(rows.value, sources, *item, params[item[1]]))

    search.in_tasks(spark, run, [(v, f) for v in ABLATIONS for f in OUTER_FOLDS],
                    "variant string, fold int, model binary").write.mode("overwrite").parquet(f"{out}/models")
    models = spark.read.parquet(f"{out}/models").collect()  # one per variant and fold
    for variant in ABLATIONS:
        own = {r["fold"]: bytes(r["model"]) for r in models if r["variant"] == variant}
        search.scored(folds, encoding, own, [spec.ID, "fold", spec.LABEL], "oof_proba") \
            .write.mode("overwrite").parquet(f"{out}/scores/variant={variant}")
    oof = spark.read.parquet(f"{out}/scores").select(
        F.col("variant").alias("model"), spec.ID, "fold", F.col(spec.LABEL).alias("y_true"), "oof_proba")
    card = metrics.oof_scorecard(oof)
    base = card.filter(F.col("model") == "baseline_25").select(
        F.col("oof_pr_auc").alias("_base")).first()
    base_ap = base["_base"] if base else None
    return card.select(F.col("model").alias("variant"), "oof_pr_auc", "oof_roc_auc", "f1",
                       "top10_lift", (F.col("oof_pr_auc") - F.lit(base_ap)).alias("gain_vs_baseline"))
