"""The score store, retraining, trial results, expected losses and churn profiles on small made-up customers."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import random
import shutil
import statistics

import pytest
from retentio.modeling import families
from retentio.operators import profile
from retentio.plans import training

SCORES = "model string, id string, fold int, y_true int, oof_proba double"


def scores(spark, model, values):
    return spark.createDataFrame([(model, f"c{i}", i % 2 + 1, int(i < 4), float(v)) for i, v in enumerate(values)], SCORES)


@pytest.fixture
def quick_search(monkeypatch):
    """One draw of each family, with few trees."""
    for name, family in families.FAMILIES.items():
        space = family.space | ({"n_estimators": [8]} if "n_estimators" in family.space else {})
        small = families.Family(name, space, 1)
        monkeypatch.setitem(families.FAMILIES, name, small)
        for constant in ("LOGISTIC_REGRESSION", "RANDOM_FOREST", "BOOSTED_SHALLOW", "BOOSTED_DEEP"):
            if getattr(training, constant).name == name:
                monkeypatch.setattr(training, constant, small)
    monkeypatch.setattr(training, "_TRAINED", {})
    monkeypatch.setattr(training, "_BUNDLES", {})


def test_a_change_of_stored_scores_publishes_a_new_champion(spark, sf001, quick_search, tmp_path):
    source = str(tmp_path / "source")
    shutil.copytree(sf001, source, ignore=lambda _, names: [n for n in names if n.split(".")[0] not in (
        "client_data", "price_data", "oof_scores", "holdout_scores")], copy_function=shutil.copyfile)
    first = training.publish_scoring_bundle(spark, source).first()
    assert training.publish_scoring_bundle(spark, source).first() == first
    other = "logistic_regression" if first["model_name"] != "logistic_regression" else "random_forest"
    oof = spark.read.parquet(f"{source}/oof_scores.parquet").toPandas()
    oof.loc[oof["model"] == other, "oof_proba"] = oof["y_true"] * 0.5 + 0.25
    oof.to_parquet(os.path.join(source, "oof_scores.parquet"))
    second = training.publish_scoring_bundle(spark, source).first()
    assert (second["model_name"], second["threshold"]) == (other, 0.75)


def test_labels_merge_spellings_and_keep_unknown_text(spark):
    gas = ["t", "TRUE", "1", "f", "0", " f ", None, "MISSING"]
    rows = [(i % 2, g, i % 3 or None, 0, "x" if i < 5 else "MISSING", None if i else "code") for i, g in enumerate(gas)]
    train = spark.createDataFrame(rows, "churn int, has_gas string, contract_end_within_3m int, renewal_within_3m int, "
                                        "channel_sales string, origin_up string")
    got = {(r["feature"], r["label"]): tuple(r)[2:] for r in profile.labelled_churn_profile(train).collect()}
    assert {k[1]: v[0] for k, v in got.items() if k[0] == "has_gas"} == {
        "has gas": 3, "electricity only": 2, " f ": 1, "no information": 2}
    assert {k[1]: v[0] for k, v in got.items() if k[0] == "channel_sales"} == {"channel 1": 5, "no information": 3}
    assert got["origin_up", "no information"] == (7, 4, pytest.approx(4 / 7), 0)
    for feature in {f for f, _ in got}:
        own = sorted(((-v[2], -v[0], k[1], v[3]) for k, v in got.items() if k[0] == feature))
        assert [o[3] for o in own] == list(range(len(own))) and sum(-o[1] for o in own) == 8
