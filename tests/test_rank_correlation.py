"""Rank correlations equal pandas' on made-up customers with ties, nulls and constant columns."""

from __future__ import annotations

import random

import pytest

from retentio.operators import profile
from retentio.operators.ordering import with_counts_below


@pytest.fixture(scope="module")
def customers(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(300):
        churn = int(rng.random() < 0.3)
        rows.append((0.0 if rng.random() < 0.8 else rng.random() + churn, rng.choice([None, 1, 2, 3 + churn]),
                     rng.random() - churn, 7.0, None, churn))
    return spark.createDataFrame(rows, "mostly_zero double, ties int, spread double, constant double, empty double, churn int")


def test_correlation_with_the_label(customers):
    found = profile.spearman_to_target(customers).orderBy("rank").collect()
    table = customers.toPandas().astype(float)
    for row in found:
        if row["feature"] in ("constant", "empty"):
            assert row["rho"] is None
        else:
            assert row["rho"] == pytest.approx(both_known(table, row["feature"], "churn"))
    assert [r["rank"] for r in found] == [1, 2, 3, 4, 5]
    assert [r["feature"] for r in found[3:]] == ["constant", "empty"]
    assert abs(found[0]["rho"]) >= abs(found[1]["rho"]) >= abs(found[2]["rho"])


def both_known(table, a, b):
    known = table[[a, b]].dropna()
    return known[a].rank().corr(known[b].rank())


def test_correlation_of_pairs(customers):
    found = {(r["feature_a"], r["feature_b"]): r for r in profile.spearman_pairs(customers).collect()}
    table = customers.toPandas().astype(float)
    assert len(found) == 10
    for a, b in (("mostly_zero", "ties"), ("mostly_zero", "spread"), ("ties", "spread")):
        assert found[a, b]["rho"] == pytest.approx(both_known(table, a, b))
        assert not found[a, b]["high"]
    assert found["ties", "constant"]["rho"] is None and found["spread", "empty"]["high"] is False


def test_pairs_with_nulls_in_different_rows(spark):
    rng = random.Random(9)
    rows = []
    for _ in range(400):
        price = None if rng.random() < 0.3 else float(rng.randint(0, 5))
        rows.append((price, None if price is None else price + rng.random(), rng.choice([None, 0.0, -0.0, 1.0]), rng.random()))
    table = spark.createDataFrame(rows, "price double, price_next double, margin double, usage double")
    known = table.toPandas()
    for row in profile.spearman_pairs(table, threshold=0.5).collect():
        expected = both_known(known, row["feature_a"], row["feature_b"])
        assert row["rho"] == pytest.approx(expected), row
        assert row["high"] == (abs(expected) >= 0.5)


def test_pairs_without_nulls(spark):
    rng = random.Random(2)
    table = spark.createDataFrame([(rng.randint(0, 4), rng.random()) for _ in range(100)], "ties int, spread double")
    known = table.toPandas()
    assert profile.spearman_pairs(table).first()["rho"] == pytest.approx(both_known(known, "ties", "spread"))


def test_one_sorted_pass_adds_up_several_counts(spark):
    rows = spark.createDataFrame([(i, "a", float(i % 3)) for i in range(9)], "id int, group string, value double")
    counts = spark.createDataFrame([("a", 0.0, 3, 1), ("a", 1.0, 3, 0), ("a", 2.0, 3, 2)], "group string, value double, every long, some long")
    found = with_counts_below(rows, counts, ["group"], "value", ["every", "some"], spread="id").collect()
    assert len(found) == 9
    told = {r["value"]: (r["at_or_below_every"], r["equal_every"], r["at_or_below_some"], r["equal_some"]) for r in found}
    assert told == {0.0: (3, 3, 1, 1), 1.0: (6, 3, 1, 0), 2.0: (9, 3, 3, 2)}
