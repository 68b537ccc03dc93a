"""Ranking and classification metrics over stored scores.

Everything starts from one threshold curve: rows are grouped by distinct score
(highest first), giving per group ``m`` rows and ``p`` positives, and running sums
``c`` and ``tp``. Equal scores are never split, so every metric is tie-aware.
Running sums use the bucketed ranking of :mod:`retentio.operators.ordering`, so a
model's scores are spread over many tasks. All operators take grouping columns, so
one plan covers every model and fold.

Zero denominators give 0 for precision, recall, F-scores and lift.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retentio.functions.columns import zero_safe_ratio
from retentio.operators.ordering import exact_quantiles, row_positions, running_sums
from retentio.session import materialize


def curve_points(scores: DataFrame, groups: Sequence[str] = ("model",), score: str = "oof_proba",
                 label: str = "y_true") -> DataFrame:
    """One row per (groups, distinct score): threshold, m, p, c, tp and the group totals
    n_all (rows) and n_pos (positives)."""
    g = list(groups)
    if not g:  # one group of all rows, so that totals are joined and not gathered in a window
        whole = scores.withColumn("_all", F.lit(0))
        return curve_points(whole, ["_all"], score, label).drop("_all")
    return _points_of_counts(scores.groupBy(*g, F.col(score).alias("threshold")).agg(
        F.count(F.lit(1)).alias("m"), F.sum(F.col(label).cast("long")).alias("p")), g)


def _points_of_counts(counts: DataFrame, g: list[str]) -> DataFrame:
    cum = running_sums(counts, g, ["threshold"], ["m", "p"], descending=True)
    totals = counts.groupBy(*g).agg(F.sum("m").alias("n_all"), F.sum("p").alias("n_pos"))
    # One totals row per group; groups are models and folds.
    cum = cum.join(F.broadcast(totals), g, "inner")
    return cum.select(*g, "threshold", "m", "p", F.col("cum_m").alias("c"),
                      F.col("cum_p").alias("tp"), "n_all", "n_pos")


def threshold_curve(points: DataFrame, groups: Sequence[str] = ("model",)) -> DataFrame:
    return points.select(
        *groups, "threshold", F.col("c").cast("long").alias("flagged"),
        F.col("tp").cast("long").alias("true_positives"),
        zero_safe_ratio("tp", "c").alias("precision"), zero_safe_ratio("tp", "n_pos").alias("recall"),
        zero_safe_ratio(F.col("tp") * 2, F.col("c") + F.col("n_pos")).alias("f1"))


def _average_precision() -> Column:
    return F.when(F.first("n_pos") > 0, F.sum((F.col("p") / F.col("n_pos")) * (F.col("tp") / F.col("c"))))


def _roc_auc() -> Column:
    n, pos = F.first("n_all"), F.first("n_pos")
    return F.when((pos > 0) & (pos < n), F.sum((F.col("m") - F.col("p")) * (F.col("tp") - F.col("p") / 2.0)) / (pos * (n - pos)))


def ranking_areas(points: DataFrame, groups: Sequence[str] = ("model",)) -> DataFrame:
    """Step-wise average precision and ROC-AUC per group (not trapezoids)."""
    return points.groupBy(*groups).agg(
        F.first("n_all").cast("long").alias("rows"), F.first("n_pos").cast("long").alias("positives"),
        _average_precision().alias("average_precision"), _roc_auc().alias("roc_auc"))


def f_beta(beta: float) -> Column:
    b2 = float(beta) ** 2
    return zero_safe_ratio(F.col("tp") * (1.0 + b2), F.col("c") + F.col("n_pos") * b2)


def _best_point(beta: float) -> Column:
    """The curve row of greatest F-beta, with that as ``_f``; equal values go to the lowest threshold."""
    f = f_beta(beta)
    return F.max_by(F.struct("threshold", "c", "tp", "n_all", "n_pos", f.alias("_f")), F.struct(f, -F.col("threshold")))


def best_threshold(points: DataFrame, groups: Sequence[str] = ("model",), beta: float = 1.0,
                   name: str = "f1") -> DataFrame:
    """Row of greatest F-beta per group; equal values go to the lowest threshold."""
    best = points.groupBy(*groups).agg(_best_point(beta).alias("b"))
    return best.select(*groups, F.col("b.threshold").alias("threshold"),
                       zero_safe_ratio("b.tp", "b.c").alias("precision"),
                       zero_safe_ratio("b.tp", "b.n_pos").alias("recall"),
                       F.col("b._f").alias(name),
                       F.col("b.c").alias("_c"), F.col("b.tp").alias("_tp"),
                       F.col("b.n_all").alias("_n"), F.col("b.n_pos").alias("_P"))


def depth_metrics(points: DataFrame, depths: Sequence[int], denominator: int,
                  groups: Sequence[str] = ("model",)) -> DataFrame:
    """Tie-aware metrics in the top ``d / denominator`` of every group, for each depth d.

    k = min(n, max(1, ceil(n d / D))) in exact integer arithmetic. The group that
    holds rank k satisfies c - m < k <= c, so each curve row serves the depths
    floor(D (c - m) / n) + 1 .. floor(D c / n): an explode of a short range
    instead of a range join.
    """
    dmin, dmax = min(depths), max(depths)
    n, c, m = F.col("n_all"), F.col("c"), F.col("m")
    lo = F.greatest(F.expr(f"((c - m) * {int(denominator)}) div n_all") + 1, F.lit(dmin)).cast("int")
    hi = F.least(F.expr(f"(c * {int(denominator)}) div n_all"), F.lit(dmax)).cast("int")
    rows = (points.withColumn("_lo", lo).withColumn("_hi", hi)
            .filter(F.col("_lo") <= F.col("_hi"))
            .withColumn("depth", F.explode(F.sequence("_lo", "_hi")))
            .filter(F.col("depth").isin(*depths)))
    k = F.least(n, F.greatest(F.lit(1), F.expr(
        f"(n_all * depth + {int(denominator) - 1}) div {int(denominator)}"))).cast("long")
    rows = rows.withColumn("k", k)
    expected = (F.col("tp") - F.col("p")) + (F.col("k") - (c - m)) * F.col("p") / m
    rows = rows.withColumn("expected", expected)
    precision = zero_safe_ratio("expected", "k")
    recall = zero_safe_ratio("expected", "n_pos")
    lift = F.when((F.col("n_pos") == 0) | (F.col("k") == 0), F.lit(0.0)).otherwise(
        (F.col("expected") / F.col("k")) / (F.col("n_pos") / n))
    return rows.select(*groups, "depth", "k", F.col("expected").alias("expected_churners"),
                       precision.alias("precision"), recall.alias("recall"), lift.alias("lift"))


def top_k_metrics(points: DataFrame, groups: Sequence[str] = ("model",),
                  percent: int = 10) -> DataFrame:
    return depth_metrics(points, [percent], 100, groups).drop("depth")


def campaign_capacity(points: DataFrame) -> DataFrame:
    """Depths 1% to 100% of one population, with the random baseline."""
    out = depth_metrics(points, list(range(1, 101)), 100, [])
    return out.select(F.col("depth").cast("int").alias("target_pct"),
                      F.col("k").alias("customer_count"), F.col("expected_churners")
                      .alias("expected_churn"), "precision", "recall", "lift",
                      (F.col("depth") / 100.0).alias("random_recall"))


def campaign_value(capacity: DataFrame, positives: int, rows: int, value_per_customer: float = 500.0,
                   save_rate: float = 0.2, unit_cost: float = 20.0,
                   fixed_cost: float = 0.0) -> DataFrame:
    """Expected net value of a campaign per depth, and gain over random targeting."""
    gain = save_rate * value_per_customer
    random_expected = F.col("customer_count") * F.lit(float(positives) / rows if rows else 0.0)
    out = capacity.select(
        "target_pct", "customer_count", "expected_churn",
        (F.col("expected_churn") * gain - F.col("customer_count") * unit_cost - fixed_cost)
        .alias("net_value"), random_expected.alias("random_expected"))
    out = out.withColumn("gain_over_random",
                         (F.col("expected_churn") - F.col("random_expected")) * gain)
    # At most 100 rows: one per depth.
    w = Window.partitionBy().orderBy(F.col("net_value").desc(), F.col("target_pct").asc())
    return out.withColumn("best_depth", F.row_number().over(w) == 1)


def _model_summaries(scores: DataFrame, beta: float, model: str, fold: str, score: str, label: str) -> DataFrame:
    """One row per model: its areas, its best F-beta row ``best``, its top tenth, and its folds' areas.

    Scores are counted once by model, fold and value. These counts feed the curve of each
    fold and, summed over folds, that of the whole model, and both are ranked together.
    """
    counts = scores.groupBy(model, F.col(fold).cast("string").alias("_part"), F.col(score).alias("threshold")).agg(
        F.count(F.lit(1)).alias("m"), F.sum(F.col(label).cast("long")).alias("p"))
    both = counts.withColumn("_part", F.explode(F.array("_part", F.lit("all")))).groupBy(model, "_part", "threshold").agg(
        F.sum("m").alias("m"), F.sum("p").alias("p"))
    k = F.least("n_all", F.greatest(F.lit(1), F.expr("(n_all * 10 + 99) div 100")))
    before = F.col("c") - F.col("m")
    caught = F.when((before < k) & (k <= F.col("c")), F.col("tp") - F.col("p") + (k - before) * F.col("p") / F.col("m"))
    parts = _points_of_counts(both, [model, "_part"]).groupBy(model, "_part").agg(
        _average_precision().alias("ap"), _roc_auc().alias("auc"), _best_point(beta).alias("best"),
        F.struct(F.first(k).alias("k"), F.max(caught).alias("caught"), F.first("n_pos").alias("n_pos"),
                 F.first("n_all").alias("n_all")).alias("top"))

    def whole(c: str) -> Column:
        return F.first(F.when(F.col("_part") == "all", F.col(c)), ignorenulls=True)

    def spread(c: str) -> list[Column]:
        own = F.when(F.col("_part") != "all", F.col(c))
        return [F.avg(own).alias(f"{c}_mean"), F.when(F.count(own) == 1, F.lit(0.0)).otherwise(F.stddev_samp(own)).alias(f"{c}_std")]

    return parts.groupBy(model).agg(*(whole(c).alias(c) for c in ("ap", "auc", "best", "top")), *spread("ap"), *spread("auc"))


def oof_scorecard(scores: DataFrame, model: str = "model", fold: str = "fold",
                  score: str = "oof_proba", label: str = "y_true") -> DataFrame:
    """Per model: pooled AP and ROC-AUC, best-F1 point, top-10% metrics, fold AP mean and std."""
    precision = zero_safe_ratio("top.caught", "top.k")
    return _model_summaries(scores, 1.0, model, fold, score, label).select(
        model, F.col("ap").alias("oof_pr_auc"), F.col("auc").alias("oof_roc_auc"),
        F.col("best.threshold").alias("f1_threshold"), zero_safe_ratio("best.tp", "best.c").alias("precision_at_f1"),
        zero_safe_ratio("best.tp", "best.n_pos").alias("recall_at_f1"), F.col("best._f").alias("f1"),
        precision.alias("top10_precision"), zero_safe_ratio("top.caught", "top.n_pos").alias("top10_recall"),
        F.when(F.col("top.n_pos") == 0, F.lit(0.0)).otherwise(
            precision / (F.col("top.n_pos") / F.col("top.n_all"))).alias("top10_lift"),
        F.col("ap_mean").alias("fold_pr_auc_mean"), F.col("ap_std").alias("fold_pr_auc_std"))


def fold_scorecard(scores: DataFrame, model: str = "model", fold: str = "fold",
                   score: str = "oof_proba", label: str = "y_true") -> DataFrame:
    areas = ranking_areas(curve_points(scores, [model, fold], score, label), [model, fold])
    return areas.select(model, F.col(fold).cast("int").alias(fold), "rows", "positives",
                        F.col("average_precision").alias("pr_auc"), "roc_auc")


def f_beta_scorecard(scores: DataFrame, beta: float = 2.0, model: str = "model",
                     fold: str = "fold", score: str = "oof_proba",
                     label: str = "y_true") -> DataFrame:
    """F-beta-optimal threshold, balanced accuracy there, and fold ROC-AUC mean and std."""
    negatives = F.col("best.n_all") - F.col("best.n_pos")
    recall = zero_safe_ratio("best.tp", "best.n_pos")
    spared = zero_safe_ratio(negatives - (F.col("best.c") - F.col("best.tp")), negatives)
    return _model_summaries(scores, beta, model, fold, score, label).select(
        model, F.col("best.threshold").alias("f2_threshold"), F.col("best._f").alias("f2"),
        zero_safe_ratio("best.tp", "best.c").alias("precision"), recall.alias("recall"),
        ((recall + spared) / 2.0).alias("balanced_accuracy"),
        F.col("auc_mean").alias("fold_roc_auc_mean"), F.col("auc_std").alias("fold_roc_auc_std"))


def model_leaderboard(scorecard: DataFrame, baseline: str = "dummy",
                      model: str = "model") -> DataFrame:
    """Candidates ranked by AP, lift and F1 (descending), fold AP std (ascending), then
    name; the baseline stays visible with rank 0."""
    role = F.when(F.col(model) == baseline, F.lit("baseline")).otherwise(F.lit("candidate"))
    w = Window.partitionBy("role").orderBy(
        F.col("oof_pr_auc").desc_nulls_last(), F.col("top10_lift").desc_nulls_last(),
        F.col("f1").desc_nulls_last(), F.col("fold_pr_auc_std").asc_nulls_last(),
        F.col(model).asc())
    ranked = scorecard.withColumn("role", role).withColumn(
        "selection_rank", F.when(F.col("role") == "baseline", F.lit(0))
        .otherwise(F.row_number().over(w)).cast("int"))
    return ranked.select("selection_rank", model, "role", *[c for c in scorecard.columns
                                                           if c != model])


def holdout_scorecard(holdout: DataFrame, threshold: float, score: str = "predicted_probability",
                      label: str = "y_true") -> DataFrame:
    """Metrics at a frozen threshold plus threshold-free ranking metrics."""
    t = F.lit(float(threshold))
    counts = holdout.agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col(score) >= t).alias("_f"),
        F.count_if((F.col(score) >= t) & (F.col(label) == 1)).alias("_tp"),
        F.coalesce(F.sum(label), F.lit(0)).alias("_P")).withColumn("_k", F.lit(0))
    pts = curve_points(holdout, [], score, label)
    areas = ranking_areas(pts.withColumn("_k", F.lit(0)), ["_k"])
    top = top_k_metrics(pts.withColumn("_k", F.lit(0)), ["_k"])
    out = counts.join(areas, "_k", "left").join(top, "_k", "left")
    return out.select(
        t.alias("threshold"), F.col("_f").cast("long").alias("flagged_count"),
        zero_safe_ratio("_f", "_n").alias("flagged_rate"),
        zero_safe_ratio("_tp", "_f").alias("precision"),
        zero_safe_ratio("_tp", "_P").alias("recall"),
        zero_safe_ratio(F.col("_tp") * 2, F.col("_f") + F.col("_P")).alias("f1"),
        F.col("average_precision").alias("pr_auc"), "roc_auc",
        F.coalesce(F.col("precision"), F.lit(0.0)).alias("top10_precision"),
        F.coalesce(F.col("recall"), F.lit(0.0)).alias("top10_recall"),
        F.coalesce(F.col("lift"), F.lit(0.0)).alias("top10_lift"))


def confusion_matrix(holdout: DataFrame, threshold: float, score: str = "predicted_probability",
                     label: str = "y_true") -> DataFrame:
    """All four cells at a frozen threshold, zero cells included."""
    pred = (F.col(score) >= F.lit(float(threshold))).cast("int")
    row = holdout.agg(*[F.count_if((F.col(label) == a) & (pred == p)).alias(f"c{a}{p}")
                        for a in (0, 1) for p in (0, 1)])
    names = {(0, 0): "TN", (0, 1): "FP", (1, 0): "FN", (1, 1): "TP"}
    arr = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                             F.lit(names[(a, p)]).alias("cell"),
                             F.col(f"c{a}{p}").cast("long").alias("customer_count"))
                    for a in (0, 1) for p in (0, 1)])
    return row.select(F.explode(arr).alias("r")).select("r.*")


def rows_in_percent(n: int, pct: Column) -> Column:
    """ceil(n pct / 100) in whole numbers, for any number of rows."""
    rows = F.lit(n).cast("long") * pct + 99
    return ((rows - rows % 100) / 100).cast("long")


def _pct_range(spark: SparkSession) -> DataFrame:
    return spark.range(1, 101).select(F.col("id").cast("int").alias("pct"))


def capture_curve(holdout: DataFrame, score: str = "predicted_probability",
                  label: str = "y_true", key: str = "id") -> DataFrame:
    """Churners caught in the first ceil(n pct / 100) rows by (score desc, id asc); no tie averaging.

    A churner at position r is caught from pct = floor(100 (r - 1) / n) + 1 on, so the
    curve is a running count over at most 100 rows.
    """
    spark = holdout.sparkSession
    n = holdout.count()
    ranked = row_positions(holdout.select(key, score, label), [], score, key, descending=True,
                           name="r")
    first = (ranked.filter(F.col(label) == 1)
             .select((F.expr(f"((r - 1) * 100) div {max(n, 1)}") + 1).cast("int"))
             .toDF("pct").groupBy("pct").agg(F.count(F.lit(1)).alias("_new")))
    total = F.sum("_new").over(Window.partitionBy())
    w = Window.partitionBy().orderBy("pct").rowsBetween(Window.unboundedPreceding, 0)
    pcts = _pct_range(spark).join(first, "pct", "left").fillna(0, ["_new"])
    captured = F.sum("_new").over(w)
    return pcts.select(
        "pct", rows_in_percent(n, F.col("pct")).alias("rows_taken"),
        captured.cast("long").alias("captured"),
        F.when(total == 0, F.lit(0.0)).otherwise(captured / total).alias("capture_rate"))


def score_histogram(scores: DataFrame, groups: Sequence[str] = ("model", "y_true"),
                    score: str = "oof_proba", bins: int = 35) -> DataFrame:
    """Density in equal-width bins per group, each group over its own score range."""
    g = list(groups)
    stats = scores.groupBy(*g).agg(F.min(score).alias("lo"), F.max(score).alias("hi"),
                                   F.count(F.lit(1)).alias("_rows"))
    stats = stats.withColumn("width", (F.col("hi") - F.col("lo")) / bins)
    # One stats row per (model, class).
    joined = scores.join(F.broadcast(stats), g, "inner")
    b = F.when(F.col("width") == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col(score) - F.col("lo")) / F.col("width")) + 1, F.lit(bins))).cast("int")
    counted = joined.withColumn("bin", b).groupBy(*g, "bin").agg(
        F.count(F.lit(1)).alias("count"), F.first("lo").alias("lo"),
        F.first("width").alias("width"), F.first("_rows").alias("_rows"))
    return counted.select(*g, "bin", (F.col("lo") + (F.col("bin") - 1) * F.col("width"))
                          .alias("bin_lower"), F.col("count").cast("long"),
                          F.when(F.col("width") == 0, F.lit(None).cast("double"))
                          .otherwise(F.col("count") / (F.col("_rows") * F.col("width")))
                          .alias("density"))


def _thin(points: DataFrame, groups: Sequence[str], max_points: int) -> DataFrame:
    """Keeps positions floor(i (N - 1) / (max - 1)), i = 0..max-1, when N > max points."""
    g = list(groups)
    sizes = points.groupBy(*g).agg(F.count(F.lit(1)).alias("_N"))
    i = F.explode(F.sequence(F.lit(0), F.lit(max_points - 1)))
    keep = (sizes.filter(F.col("_N") > max_points).select(*g, "_N", i.alias("_i"))
            .select(*g, F.expr(f"(_i * (_N - 1)) div {max_points - 1}").alias("point_index")).distinct())
    small = sizes.filter(F.col("_N") <= max_points).select(*g)
    return (points.join(small, g, "left_semi")
            .unionByName(points.join(keep, [*g, "point_index"], "left_semi")))


def _positions(points: DataFrame, groups: Sequence[str], descending: bool) -> DataFrame:
    """0-based position of each curve point in threshold order."""
    ones = points.withColumn("_one", F.lit(1))
    return running_sums(ones, list(groups), ["threshold"], ["_one"], descending=descending) \
        .withColumn("point_index", (F.col("cum__one") - 1).cast("long")).drop("_one", "cum__one")


def pr_curve(points: DataFrame, groups: Sequence[str] = ("model",),
             max_points: int = 700) -> DataFrame:
    """Precision-recall points by ascending threshold, ending at recall 0 and precision 1."""
    g = list(groups)
    curve = _positions(points, g, descending=False).select(
        *g, "point_index", "threshold", zero_safe_ratio("tp", "c").alias("precision"),
        zero_safe_ratio("tp", "n_pos").alias("recall"))
    ends = points.groupBy(*g).agg(F.count(F.lit(1)).cast("long").alias("point_index")).select(
        *g, "point_index", F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return _thin(curve.unionByName(ends), g, max_points).select(
        *g, F.col("point_index").cast("int"), "threshold", "precision", "recall")


def roc_curve(points: DataFrame, groups: Sequence[str] = ("model",),
              max_points: int = 700) -> DataFrame:
    """ROC points from (0, 0) by falling threshold; inner points whose steps in and out are
    equal are dropped. Neighbours are found by equi-joins on position, not a global window."""
    g = list(groups)
    pos = materialize(_positions(points, g, descending=True).select(
        *g, "point_index", "threshold", (F.col("c") - F.col("tp")).alias("fp"), "tp", "n_all",
        "n_pos"))
    last = points.groupBy(*g).agg((F.count(F.lit(1)) - 1).alias("_last"))
    prev = pos.select(*g, (F.col("point_index") + 1).alias("point_index"),
                      F.col("fp").alias("_fp0"), F.col("tp").alias("_tp0"))
    nxt = pos.select(*g, (F.col("point_index") - 1).alias("point_index"),
                     F.col("fp").alias("_fp2"), F.col("tp").alias("_tp2"))
    j = (pos.join(prev, [*g, "point_index"], "left").join(nxt, [*g, "point_index"], "left")
         .join(F.broadcast(last), g, "inner"))
    equal_steps = (((F.col("fp") - F.col("_fp0")) == (F.col("_fp2") - F.col("fp")))
                   & ((F.col("tp") - F.col("_tp0")) == (F.col("_tp2") - F.col("tp"))))
    kept = j.filter((F.col("point_index") == 0) | (F.col("point_index") == F.col("_last"))
                    | ~F.coalesce(equal_steps, F.lit(False)))
    neg = F.col("n_all") - F.col("n_pos")
    renum = running_sums(kept.select(*g, "point_index", "threshold", "fp", "tp", "n_all", "n_pos")
                         .withColumn("_one", F.lit(1)), g, ["point_index"], ["_one"])
    inner = renum.select(*g, F.col("cum__one").cast("long").alias("point_index"), "threshold",
                         F.col("fp").cast("long").alias("fp"), F.col("tp").cast("long").alias("tp"),
                         "n_all", "n_pos")
    start = points.groupBy(*g).agg(F.first("n_all").alias("n_all"), F.first("n_pos").alias("n_pos")).select(
        *g, F.lit(0).cast("long").alias("point_index"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0).cast("long").alias("fp"), F.lit(0).cast("long").alias("tp"), "n_all", "n_pos")
    out = start.unionByName(inner).select(
        *g, "point_index", "threshold", zero_safe_ratio("fp", neg).alias("fpr"),
        zero_safe_ratio("tp", "n_pos").alias("tpr"))
    return _thin(materialize(out), g, max_points).select(
        *g, F.col("point_index").cast("int"), "threshold", "fpr", "tpr")


def calibration_deciles(holdout: DataFrame, score: str = "predicted_probability",
                        label: str = "y_true", key: str = "id", groups: int = 10) -> DataFrame:
    """Mean score versus observed rate in equal-sized score groups (by score, then id)."""
    n = holdout.count()
    ranked = row_positions(holdout.select(key, score, label), [], score, key, name="r")
    decile = F.expr(f"(r * {groups} + {max(n, 1) - 1}) div {max(n, 1)}").cast("int")
    return (ranked.withColumn("decile", decile).groupBy("decile").agg(
        F.count(F.lit(1)).cast("long").alias("customers"), F.avg(score).alias("mean_score"),
        F.min(score).alias("min_score"), F.max(score).alias("max_score"),
        F.avg(F.col(label).cast("double")).alias("observed_rate"))
        .withColumn("gap", F.col("mean_score") - F.col("observed_rate")))


def score_quantile(scores: DataFrame, q: float, score: str = "predicted_probability") -> float | None:
    """Exact interpolated quantile of a score column (position q (n - 1))."""
    row = exact_quantiles(scores, [], score, {"q": q}).first()
    return None if row is None else row["q"]
