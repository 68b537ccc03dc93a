"""Calibration, campaign plans and monitoring on small made-up customers, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from retentio.operators import calibration, drift


def test_calibration_is_the_least_squares_monotone_fit(spark):
    fitted = spark.createDataFrame([(0.1, 0), (0.2, 1), (0.3, 0), (0.4, 1), (None, 1)], "s double, y int")
    steps = calibration.fit_steps(fitted, "s", "y")
    asked = spark.createDataFrame([(s,) for s in (0.05, 0.1, 0.15, 0.2, 0.35, 0.4, 0.9, None)], "s double")
    got = {r["s"]: r["churn_probability"] for r in calibration.calibrated(asked, steps, "s").collect()}
    assert got == {0.05: 0, 0.1: 0, 0.15: 0, 0.2: 0.5, 0.35: 0.5, 0.4: 1, 0.9: 1, None: None}


def test_calibration_gives_equal_scores_one_value_and_keeps_the_rate(spark):
    rng = random.Random(3)
    rows = [(round(rng.random(), 2), int(rng.random() < 0.3)) for _ in range(500)]
    fitted = spark.createDataFrame(rows, "s double, y int").repartition(5)
    values = calibration.calibrated(fitted, calibration.fit_steps(fitted, "s", "y"), "s").collect()
    by_score = {r["s"]: r["churn_probability"] for r in values}
    assert [by_score[s] for s in sorted(by_score)] == sorted(by_score.values())
    assert sum(r["churn_probability"] for r in values) == pytest.approx(sum(y for _, y in rows))


@pytest.fixture(scope="module")
def scored(spark):
    rng = random.Random(8)
    return spark.createDataFrame([(f"{i * 7919 % 1009:03x}", round(rng.random(), 1)) for i in range(205)], "id string, risk_score double")


def ranked(scored):
    return [r["id"] for r in sorted(scored.collect(), key=lambda r: (-r["risk_score"], r["id"]))]


def test_population_stability_matches_a_plain_count(spark):
    rng = random.Random(2)
    before = [(rng.choice([None, *range(12)]), rng.choice(["x", "y", None]), 1.0) for _ in range(300)]
    after = [(rng.choice([None, *range(4, 16)]), rng.choice(["x", "z"]), None) for _ in range(200)]
    frames = [spark.createDataFrame(rows, "n int, t string, gone double") for rows in (before, after)]
    got = {r["feature"]: r for r in drift.population_stability(*frames, ["n", "t", "gone"]).collect()}
    known = sorted(r[0] for r in before if r[0] is not None)
    edges = {known[-(-k * len(known) // 10) - 1] for k in range(1, 10)}
    for at, name in enumerate(("n", "t", "gone")):
        def place(v, name=name):
            return v if v is None or name != "n" else sum(e < v for e in edges)
        old, new = [place(r[at]) for r in before], [place(r[at]) for r in after]
        shares = [(max(old.count(b) / 300, 1e-4), max(new.count(b) / 200, 1e-4)) for b in {*old, *new}]
        assert got[name]["psi"] == pytest.approx(sum((c - r) * math.log(c / r) for r, c in shares))
        assert (got[name]["reference_count"], got[name]["current_count"]) == (300, 200)
        assert got[name]["reference_null_rate"] == pytest.approx(old.count(None) / 300)
        assert got[name]["current_null_rate"] == pytest.approx(new.count(None) / 200)
    empty = drift.population_stability(frames[0], frames[1].limit(0), ["n"]).first()
    assert empty["psi"] is None and empty["current_count"] == 0
