"""Split integrity, stage reconciliation and training contract on small made-up tables
that break each rule, checked against a plain Python count of the same faults."""

from __future__ import annotations

from collections import Counter

from retentio.operators import quality

INF = float("inf")


def _split_rows():
    # Made up for the test: a clean id, an id in both splits, a repeated id, an id
    # with an unknown split, a null split, a null id, an unexpected id and an
    # infinite value.
    return [
        ("a", "train", 1.0), ("b", "train", 2.0), ("b", "test", 2.0),
        ("c", "test", 3.0), ("c", "test", 3.0), ("d", "valid", 4.0),
        ("e", None, None), (None, "train", 5.0), ("x", "train", INF),
        ("f", "test", -INF),
    ]


def _brute_split(rows, expected):
    ids = Counter(r[0] for r in rows)
    by_split: dict = {}
    for i, s, _ in rows:
        by_split.setdefault(i, set()).add(s)
    present = set(ids)
    return {
        "rows": len(rows),
        "train_rows": sum(r[1] == "train" for r in rows),
        "test_rows": sum(r[1] == "test" for r in rows),
        "bad_split_rows": sum(r[1] not in ("train", "test") for r in rows),
        "duplicate_rows": sum(n - 1 for n in ids.values()),
        "ids_in_both_splits": sum({"train", "test"} <= s for s in by_split.values()),
        "missing_ids": len(set(expected) - present),
        # A null id never matches an expected id.
        "unexpected_ids": len({i for i in present if i is None or i not in expected}),
        "infinite_cells": sum(r[2] in (INF, -INF) for r in rows),
    }


def test_split_integrity_counts_every_fault(spark):
    rows = _split_rows()
    expected = ["a", "b", "c", "d", "e", "f", "g"]
    table = spark.createDataFrame(rows, "id string, split string, v double")
    exp = spark.createDataFrame([(i,) for i in expected + ["a"]], "id string")
    got = quality.split_integrity(table, exp, ["v"]).first().asDict()
    want = _brute_split(rows, expected)
    assert {k: got[k] for k in want} == want
    assert got["valid"] is False


def test_split_integrity_clean_table_is_valid(spark):
    table = spark.createDataFrame([("a", "train", 1.0), ("b", "test", None)],
                                  "id string, split string, v double")
    exp = table.select("id")
    got = quality.split_integrity(table, exp, ["v"]).first()
    assert got["valid"] is True and got["rows"] == 2


def test_split_integrity_empty_table_is_not_valid(spark):
    table = spark.createDataFrame([], "id string, split string, v double")
    got = quality.split_integrity(table, table.select("id"), ["v"]).first()
    assert got["rows"] == 0 and got["valid"] is False


def test_stage_reconciliation(spark):
    # Made up for the test: one lost id, one new id, one relabelled id, one null label
    # on both sides (not a mismatch) and one null label on one side only.
    before = spark.createDataFrame(
        [("a", 0), ("b", 1), ("c", 0), ("d", None), ("e", None)], "id string, churn int")
    after = spark.createDataFrame(
        [("a", 0), ("c", 1), ("d", None), ("e", 1), ("z", 0)], "id string, churn int")
    got = quality.stage_reconciliation(before, after).first().asDict()
    assert got == {"before_rows": 5, "after_rows": 5, "matched_ids": 4, "missing_ids": 1,
                   "extra_ids": 1, "label_mismatches": 2, "consistent": False}
    same = quality.stage_reconciliation(before, before).first()
    assert same["consistent"] is True


def test_training_contract_reports_all_violations(spark):
    features = ["channel_sales", "has_gas", "origin_up", "cons_12m"]
    # Made up for the test: a repeated id, a null id, a label of 2, a null label, a
    # missing feature, an extra column and a rejected price-trend feature.
    df = spark.createDataFrame(
        [("a", "x", "t", "o", 0, 1.0), ("a", "x", "f", "o", 1, 1.0),
         (None, "y", "t", "o", 2, 1.0), ("c", "y", "t", "o", None, 1.0)],
        f"id string, channel_sales string, has_gas string, origin_up string, "
        f"churn int, price_slope double")
    got = quality.training_contract(df, features, banned=["price_slope"]).first().asDict()
    assert got["rows"] == 4
    assert got["duplicate_ids"] == 1
    assert got["null_ids"] == 1
    assert got["bad_labels"] == 2
    assert (got["positives"], got["negatives"]) == (1, 1)
    assert got["missing_features"] == ["cons_12m"]
    assert got["extra_features"] == ["price_slope"]
    assert got["banned_features"] == ["price_slope"]
    assert got["missing_required"] == []
    assert got["valid"] is False


def test_training_contract_needs_both_classes(spark):
    df = spark.createDataFrame([("a", "x", 0), ("b", "y", 0)],
                               "id string, channel_sales string, churn int")
    got = quality.training_contract(df, ["channel_sales"], required=["channel_sales"]).first()
    assert got["positives"] == 0 and got["valid"] is False
    ok = spark.createDataFrame([("a", "x", 0), ("b", "y", 1)],
                               "id string, channel_sales string, churn int")
    assert quality.training_contract(ok, ["channel_sales"],
                                     required=["channel_sales"]).first()["valid"] is True
