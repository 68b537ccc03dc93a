"""Score curves, threshold reports, campaign outcomes, rebalancing and feature preparation against worked answers."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from retentio.modeling import prep
from retentio.operators import metrics, splits


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    return [("m", i % 2 + 1, round(rng.random(), 2), int(rng.random() < 0.3)) for i in range(300)]


@pytest.fixture(scope="module")
def scores(spark, rows):
    return spark.createDataFrame(rows, "model string, fold int, oof_proba double, y_true int").repartition(4)


def counts(rows, threshold):
    flagged = [y for _, _, s, y in rows if s >= threshold]
    return len(flagged), sum(flagged)


def test_precision_recall_curve(rows, scores):
    got = metrics.pr_curve(metrics.curve_points(scores)).orderBy("point_index").collect()
    churners = sum(r[3] for r in rows)
    levels = sorted({r[2] for r in rows})
    want = [(i, t, counts(rows, t)[1] / counts(rows, t)[0], counts(rows, t)[1] / churners) for i, t in enumerate(levels)]
    assert [tuple(r)[1:] for r in got] == [pytest.approx(w) for w in want] + [(len(levels), None, 1.0, 0.0)]


def test_roc_curve_drops_points_between_equal_steps(rows, scores):
    got = metrics.roc_curve(metrics.curve_points(scores)).orderBy("point_index").collect()
    churners = sum(r[3] for r in rows)
    points = [(t, *counts(rows, t)) for t in sorted({r[2] for r in rows}, reverse=True)]
    points = [(t, n - hit, hit) for t, n, hit in points]
    kept = [p for i, p in enumerate(points) if i in (0, len(points) - 1) or
            (p[1] - points[i - 1][1], p[2] - points[i - 1][2]) != (points[i + 1][1] - p[1], points[i + 1][2] - p[2])]
    want = [(None, 0.0, 0.0)] + [(t, fp / (300 - churners), tp / churners) for t, fp, tp in kept]
    assert [r["point_index"] for r in got] == list(range(len(want)))
    assert [tuple(r)[2:] for r in got] == [w if w[0] is None else pytest.approx(w) for w in want]


def test_long_curves_keep_evenly_spaced_points(scores):
    points = metrics.curve_points(scores)
    whole = metrics.pr_curve(points).count()
    got = [r["point_index"] for r in metrics.pr_curve(points, max_points=7).orderBy("point_index").collect()]
    assert got == [i * (whole - 1) // 6 for i in range(7)]


def test_f_beta_scorecard(rows, scores):
    got = metrics.f_beta_scorecard(scores).first()
    churners, best = sum(r[3] for r in rows), None
    for t in sorted({r[2] for r in rows}):
        n, hit = counts(rows, t)
        value = 5 * hit / (n + 4 * churners)
        if best is None or value > best[0] + 1e-12:
            best = (value, t, hit / n, hit / churners, (hit / churners + 1 - (n - hit) / (300 - churners)) / 2)
    assert (got["f2"], got["f2_threshold"], got["precision"], got["recall"], got["balanced_accuracy"]) == pytest.approx(best)
    areas = []
    for fold in (1, 2):
        yes, no = ([s for _, f, s, y in rows if f == fold and y == want] for want in (1, 0))
        areas.append(sum((a > b) + (a == b) / 2 for a in yes for b in no) / len(yes) / len(no))
    assert (got["fold_roc_auc_mean"], got["fold_roc_auc_std"]) == pytest.approx((statistics.mean(areas), statistics.stdev(areas)))


def test_rebalancing(spark):
    train = spark.createDataFrame([(f"{i:02d}", int(i < 3)) for i in range(13)], "id string, churn int")
    weights = {r["churn"]: r["weight"] for r in splits.class_weights(train).collect()}
    assert weights == pytest.approx({1: 13 / 6, 0: 13 / 20})
    less = [tuple(r) for r in splits.undersample_majority(train).collect()]
    assert len(set(less)) == 6 and sum(y for _, y in less) == 3
    more = [tuple(r) for r in splits.oversample_minority(train).collect()]
    assert sorted(more.count((f"{i:02d}", 1)) for i in range(3)) == [3, 3, 4] and len(more) == 20
    again = [tuple(r) for r in splits.oversample_minority(train.repartition(5)).collect()]
    assert sorted(more) == sorted(again)


def test_preparation_learns_from_training_rows_only(spark):
    rows = [("a", 1.0, "x"), ("b", 4.0, None), ("c", 2.0, "y"), ("d", 10.0, "x"), ("e", None, "x"), ("f", 900.0, "new"), ("g", None, "y")]
    table = spark.createDataFrame(rows, "id string, v double, c string")
    train = table.where("id < 'f'")
    imputed = prep.median_impute_long(table, train, ["v"])
    got = {r["id"]: (r["imputed_value"], r["missing_indicator"]) for r in imputed.collect()}
    assert got == {"a": (1.0, 0.0), "b": (4.0, 0.0), "c": (2.0, 0.0), "d": (10.0, 0.0), "e": (3.0, 1.0), "f": (900.0, 0.0), "g": (3.0, 1.0)}
    scaled = {r["id"]: r["scaled_value"] for r in prep.standard_scale_long(imputed, train.select("id")).collect()}
    seen = [1.0, 4.0, 2.0, 10.0, 3.0]
    assert scaled == pytest.approx({i: (v - 4.0) / statistics.pstdev(seen) for i, (v, _) in got.items()})
    marked = prep.median_impute_long(table.join(train.select("id", F.lit(True).alias("seen")), "id", "left"), train, ["v"], keep=["seen"])
    assert {r["id"]: r["scaled_value"] for r in prep.standard_scale_long(marked, F.col("seen")).collect()} == pytest.approx(scaled)
    marks = {(r["id"], r["category"]): r["indicator"] for r in prep.one_hot_long(table, train, ["c"]).collect()}
    assert len(marks) == 21 and {k for k, v in marks.items() if v == 1.0} == {
        ("a", "x"), ("b", "MISSING"), ("c", "y"), ("d", "x"), ("e", "x"), ("g", "y")}
