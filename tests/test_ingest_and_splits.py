"""Ingestion types strictly, keeps exact repeats once and quarantines conflicting keys;
splits and folds are reproducible and do not depend on partitioning."""

from __future__ import annotations

import pytest
from retentio.operators import splits
from retentio.sources import ingest

A, B, C, D = ("a" * 32, "b" * 32, "c" * 32, "d" * 32)


def _customers(spark, n=1000, parts=1):
    rows = [(f"{i:032x}", 1 if i % 10 == 0 else 0) for i in range(n)]
    return spark.createDataFrame(rows, "id string, churn int").repartition(parts)


def test_split_is_reproducible_and_stratified(spark):
    one = {r["id"]: r["split"] for r in splits.stratified_split(_customers(spark, parts=1)).collect()}
    many = {r["id"]: r["split"] for r in splits.stratified_split(_customers(spark, parts=7)).collect()}
    assert one == many
    test_ids = {i for i, s in one.items() if s == "test"}
    churners = {f"{i:032x}" for i in range(0, 1000, 10)}
    assert len(test_ids) == 200
    assert len(test_ids & churners) == 20


def test_folds_are_balanced_per_class(spark):
    folds = splits.stratified_folds(_customers(spark, parts=3), k=5)
    sizes = {(r["churn"], r["fold"]): r["count"]
             for r in folds.groupBy("churn", "fold").count().collect()}
    assert sorted(sizes.values()) == [20] * 5 + [180] * 5
    again = splits.stratified_folds(_customers(spark, parts=5), k=5)
    assert folds.select("id", "fold").exceptAll(again.select("id", "fold")).isEmpty()


def test_rows_of_picked_keys_keep_every_copy(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("b", 1), (None, 3)] * 50, "id string, n int")
    found = ingest.rows_of(rows, spark.createDataFrame([("a",), ("c",)], "id string"), ["id"])
    assert sorted((r["id"], r["n"]) for r in found.collect()) == [("a", 1)] * 100 + [("a", 2)] * 50


def test_a_null_or_a_signed_zero_tells_versions_apart_only_if_values_differ(spark):
    rows = [("a", 0.0, "x"), ("a", -0.0, "x"), ("b", 1.0, None), ("b", 1.0, "x"), ("c", None, "x"), ("c", 2.0, None),
            ("d", None, None), ("d", None, None), ("e", 1.0, "x"), ("e", 1.0, "x"), ("e", 2.0, "x"), (None, 3.0, "y")]
    clean, conflicting, counts = ingest.collapse_versions(spark.createDataFrame(rows, "id string, n double, t string"), ["id"])
    assert {(r["id"], str(r["n"]), r["t"]) for r in clean.collect()} == {("a", "0.0", "x"), ("d", "None", None), (None, "3.0", "y")}
    assert sorted(r["id"] for r in conflicting.collect()) == ["b", "b", "c", "c", "e", "e", "e"]
    assert counts.first().asDict() == {"total_rows": 12, "distinct_rows": 9, "distinct_keys": 6}
