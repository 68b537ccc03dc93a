"""Models, importance and explanations on made-up customers whose churn follows one planted feature."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest

from retentio.modeling import learners, prep, search
from retentio.modeling.families import BOOSTED_DEEP, BOOSTED_SHALLOW, FAMILIES, LOGISTIC_REGRESSION, RANDOM_FOREST, Family
from retentio.operators import metrics, splits

NUMERIC, CATEGORICAL = ["size", "age"], ["colour", "shape", "town"]
SETTINGS = {
    "logistic_regression": {"C": 1.0, "class_weight": None, "max_iter": 100},
    "random_forest": {"n_estimators": 20, "max_depth": None, "min_samples_split": 2, "min_samples_leaf": 2,
                      "max_features": "0.5", "class_weight": "balanced"},
    "xgboost": {"n_estimators": 20, "learning_rate": 0.1, "max_depth": 3, "subsample": 0.8, "colsample_bytree": 0.9,
                "scale_pos_weight": 3},
    "lightgbm": {"n_estimators": 20, "learning_rate": 0.1, "num_leaves": 15, "max_depth": None,
                 "min_child_samples": 20, "colsample_bytree": 1.0},
}


@pytest.fixture(scope="module")
def train(spark):
    rng = random.Random(4)
    rows = []
    for i in range(400):
        shape = rng.choice("pqr")
        churn = int(rng.random() < (0.9 if shape == "q" else 0.1))
        rows.append((f"c{i:03d}", rng.random(), rng.choice([None, 1.0, 2.0, 4.0]), rng.choice("abcd"), shape,
                     rng.choice(["x", None, "z"]), churn))
    return spark.createDataFrame(rows, "id string, size double, age double, colour string, shape string, town string, churn int")


@pytest.fixture(scope="module")
def encoding(train):
    return prep.encoding(train, NUMERIC, CATEGORICAL)


def test_sources_cover_the_numbers_and_unseen_categories_are_zeros(spark, encoding):
    new = spark.createDataFrame([("n", 0.5, None, "new", "new", "new")], "id string, size double, age double, colour string, shape string, town string")
    numbers = new.select(encoding.column().alias("x")).first()["x"]
    assert len(numbers) == len(encoding.sources) == 2 + 2 + 4 + 3 + 3
    assert numbers[0] == 0.5 and math.isnan(numbers[1]) and numbers[2:4] == [0.0, 1.0]
    assert numbers[4:] == [0.0] * 10


@pytest.mark.parametrize("family", [LOGISTIC_REGRESSION, RANDOM_FOREST, BOOSTED_SHALLOW, BOOSTED_DEEP], ids=lambda f: f.name)
def test_search_compares_all_draws_and_beats_the_churn_rate(spark, train, encoding, family):
    small = Family(family.name, family.space | ({"n_estimators": [10, 20]} if "n_estimators" in family.space else {}), 3)
    folds = splits.stratified_folds(train, 2, 42)
    rows, seeds = search.labelled_rows(folds, encoding), {1: 43, 2: 44}
    draws = search.searched(spark, small, rows, seeds).collect()
    assert sorted((r["fold"], r["draw"]) for r in draws) == [(f, d) for f in (1, 2) for d in (1, 2, 3)]
    for fold in (1, 2):
        ranked = sorted((r for r in draws if r["fold"] == fold), key=lambda r: r["rank"])
        assert [(-r["mean_ap"], r["draw"]) for r in ranked] == sorted((-r["mean_ap"], r["draw"]) for r in ranked)
    best = {r["fold"]: r["params"] for r in draws if r["rank"] == 1}
    models = {r["fold"]: bytes(r["model"]) for r in search.fitted(spark, small, rows, best, seeds).collect()}
    found = search.scored(folds, encoding, models, ["id", "churn"]).toPandas()
    assert len(found) == 400 and found["score"].between(0, 1).all()
    assert learners.average_precision(found["churn"].to_numpy(), found["score"].to_numpy()) > 1.5 * found["churn"].mean()


def shapley_by_subsets(model, x, columns):
    """Shapley values from the score of one row for every subset of known columns."""
    x = learners.filled(x[None], model["fill"])[0]

    def value(node, known):
        feature, left = model["feature"][node], model["left"][node]
        if feature < 0:
            return model["value"][node]
        if feature in known:
            return value(left + (x[feature] > model["threshold"][node]), known)
        return sum(model["cover"][c] * value(c, known) for c in (left, left + 1)) / model["cover"][node]

    def score(known):
        if "coefficient" in model:
            return sum(model["coefficient"][c] * (x[c] - model["mean"][c]) / model["scale"][c] for c in known)
        return sum(value(root, known) for root in model["root"])

    out = []
    for c in range(columns):
        rest = [o for o in range(columns) if o != c]
        out.append(sum((score({*some, c}) - score(set(some))) / (columns * math.comb(columns - 1, size))
                       for size in range(columns) for some in itertools.combinations(rest, size)))
    return out


@pytest.mark.parametrize("name", sorted(FAMILIES))
def test_contributions_are_shapley_values(name):
    """Trees split some columns again and again, and a column without information is never used."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 5))
    x[rng.random(x.shape) < 0.1] = np.nan
    x[:, 4] = 1.0
    y = (np.nan_to_num(x[:, 0] * x[:, 1]) + np.sin(3 * np.nan_to_num(x[:, 2])) + rng.normal(size=300) > 0.5).astype(float)
    model = learners.with_covers(FAMILIES[name].fit(SETTINGS[name] | {"n_estimators": 4}, x, y, seed=2)[0], x)
    parts, bias = learners.contributions(model, x)
    for row in (0, 7, 60):
        assert parts[row] == pytest.approx(shapley_by_subsets(model, x[row], 5), abs=1e-9)
    score = learners.predict(model, x)
    assert bias + parts.sum(axis=1) == pytest.approx(score if "votes" in model else np.log(score / (1 - score)), abs=1e-9)


def test_fits_never_read_the_fold_they_leave_out():
    rng = np.random.default_rng(0)
    x, fold = rng.normal(size=(90, 4)), np.arange(90) % 3
    y = (rng.random(90) < 0.4).astype(float)
    changed = np.where((fold == 1)[:, None], 99.0, x)
    scores = [search.inner_score(BOOSTED_DEEP, SETTINGS["lightgbm"], search.LabelledRows(v, y, fold), 1, 0, 7)
              for v in (x, changed)]
    assert scores[0] == scores[1]


def test_task_average_precision_equals_the_distributed_one(spark):
    y, score = np.array([1, 0, 1, 0, 0, 1.0]), np.array([0.9, 0.9, 0.5, 0.5, 0.2, 0.1])
    table = spark.createDataFrame([("m", int(a), float(b)) for a, b in zip(y, score)], "model string, y_true int, oof_proba double")
    whole = metrics.ranking_areas(metrics.curve_points(table)).first()["average_precision"]
    assert learners.average_precision(y, score) == pytest.approx(whole) == pytest.approx((0.5 + 0.5 + 0.5) / 3)
    assert learners.average_precision(np.zeros(3), np.ones(3)) is None


def test_trees_split_where_the_squared_error_falls_most():
    x = np.array([[1.0, 5], [2, 5], [3, 6], [4, 6], [5, 5], [6, 6]])
    y = np.array([0, 0, 0, 1, 1, 1.0])
    bins, edges = learners.binned(x, 6)
    tree, leaf = learners.grow(bins, -y, np.ones(6), np.ones(6), depth=1, min_leaf=1)
    assert (tree["feature"][0], edges[0][tree["cut"][0]]) == (0, 3.5)
    assert tree["value"].tolist() == [0.5, 0.0, 1.0] and leaf.tolist() == [1, 1, 1, 2, 2, 2]


def test_below_the_root_a_boosted_tree_adds_up_only_the_smaller_children(monkeypatch):
    rng = np.random.default_rng(3)
    x, sums = np.round(rng.normal(size=(400, 3)), 1), learners.split_sums
    y = (x[:, 0] * x[:, 1] + rng.normal(size=400) / 5 > 0).astype(float)
    added = []
    monkeypatch.setattr(learners, "split_sums", lambda bins, columns, values, rows, node: added.append(len(rows)) or sums(
        bins, columns, values, rows, node))
    bins, edges = learners.binned(x, 400)
    tree, leaf = learners.grow(bins, 0.3 - y, np.full(400, 0.21), np.ones(400), depth=4, min_leaf=5)
    assert added[0] == 400 and len(added) == 4 and max(added[1:]) <= 200
    for node in np.unique(leaf):  # the values are those of the rows in each leaf, whichever way they were added up
        rows = leaf == node
        assert tree["value"][node] == pytest.approx((y[rows] - 0.3).sum() / (0.21 * rows.sum()))
        assert rows.sum() >= 5


def test_columns_of_two_bins_added_up_together_give_the_same_trees():
    rng = np.random.default_rng(8)
    group = rng.integers(0, 40, 900)
    x = np.column_stack([rng.normal(size=(900, 2)), group[:, None] == np.arange(40), rng.random((900, 12)) < 0.3]).astype(float)
    y = ((x[:, 0] > 0) ^ (group % 3 == 0) ^ (rng.random(900) < 0.1)).astype(float)
    bins, _ = learners.binned(x, 900)
    flags = learners.bundled(bins)
    assert sorted(np.concatenate([f.columns for f in flags])) == list(range(2, 54)) and 1 < len(flags) < 10
    some = np.arange(0, 54, 2)
    for own in ({"some": some}, {"columns_per_split": 30, "marks": True}):
        trees = [learners.grow(bins, -y, np.ones(900), np.ones(900), 6, 2, rng=np.random.default_rng(1), flags=f, **own)[0]
                 for f in ((), flags)]
        assert len(trees[0]["feature"]) > 20
        for name, values in trees[0].items():
            assert values.tolist() == trees[1][name].tolist()
