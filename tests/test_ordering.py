"""Distributed ranking helpers agree with a single-machine computation."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from retentio.operators.ordering import _with_text_ranges, exact_quantiles, row_positions, running_sums, with_counts_below


def _frame(spark, n=400, seed=3):
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame({
        "g": rng.choice(["a", "b", "c"], n),
        "v": np.round(rng.normal(size=n), 1),
        "id": [f"{x:032x}" for x in rng.integers(0, 2**62, n)],
        "y": rng.integers(0, 2, n),
    })
    # a hot value shared by many rows
    pdf.loc[: n // 3, "v"] = 0.5
    return pdf, spark.createDataFrame(pdf)


def test_running_sums_match_cumsum(spark):
    pdf, df = _frame(spark)
    agg = df.groupBy("g", "v").count()
    out = running_sums(agg, ["g"], ["v"], ["count"], descending=True, buckets=5).toPandas()
    ref = pdf.groupby(["g", "v"]).size().rename("count").reset_index()
    ref = ref.sort_values(["g", "v"], ascending=[True, False])
    ref["cum_count"] = ref.groupby("g")["count"].cumsum()
    m = out.merge(ref, on=["g", "v"], suffixes=("", "_ref"))
    assert len(m) == len(ref)
    assert (m["cum_count"] == m["cum_count_ref"]).all()


def test_row_positions_follow_value_then_id(spark):
    pdf, df = _frame(spark)
    out = row_positions(df, ["g"], "v", "id", buckets=4).toPandas()
    ref = pdf.sort_values(["g", "v", "id"]).copy()
    ref["pos"] = ref.groupby("g").cumcount() + 1
    m = out.merge(ref[["id", "pos"]], on="id")
    assert len(m) == len(pdf)
    assert (m["position"] == m["pos"]).all()


def test_ties_are_split_although_their_ids_begin_alike(spark):
    rows = spark.range(5_000).selectExpr("format_string('customer-%08d', id) as id", "0.5 as v")
    sizes = [r["count"] for r in _with_text_ranges(rows, "id", 4, "part").groupBy("part").count().collect()]
    assert len(sizes) == 4 and max(sizes) < 2_500
    placed = row_positions(rows, [], "v", "id", buckets=4)
    assert placed.where("position != int(substring(id, 10)) + 1").count() == 0


def test_exact_quantiles_interpolate_like_numpy(spark):
    pdf, df = _frame(spark)
    probs = {"p01": 0.01, "q1": 0.25, "med": 0.5, "q3": 0.75, "p99": 0.99}
    out = exact_quantiles(df, ["g"], "v", probs, buckets=3).toPandas().set_index("g")
    for g, part in pdf.groupby("g"):
        for name, q in probs.items():
            assert abs(out.loc[g, name] - np.quantile(part["v"], q)) < 1e-9


def test_exact_quantiles_small_case(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (50.0,), (51.0,), (None,)], "x double")
    out = exact_quantiles(df, [], "x", {"q1": 0.25, "median": 0.5}).first()
    assert out["q1"] == 2.5
    assert out["median"] == 7.0


def test_counts_below_match_a_plain_count(spark):
    pdf, df = _frame(spark)
    known = spark.createDataFrame([("a", -0.5, 3), ("a", 0.5, 4), ("b", 0.5, 5), ("b", 9.0, 6)], "g string, v double, n long")
    odd = spark.createDataFrame([("a", None, "no value", 0), ("c", 0.5, "no counts", 0)], df.schema)
    out = with_counts_below(df.union(odd), known, ["g"], "v", "n", spread="id", buckets=6).toPandas()
    assert len(out) == len(pdf) + 2
    table = known.toPandas()
    for row in out.itertuples():
        if np.isnan(row.v):
            assert np.isnan(row.at_or_below) and np.isnan(row.equal)
            continue
        here = table[table["g"] == row.g]
        assert row.at_or_below == here.loc[here["v"] <= row.v, "n"].sum()
        assert row.equal == here.loc[here["v"] == row.v, "n"].sum()


def test_a_common_value_is_counted_in_several_partitions(spark):
    rows = spark.range(20_000).selectExpr("id", "if(id % 2 = 0, 0.5, id / 20000) as v")
    counts = rows.groupBy("v").count()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        placed = with_counts_below(rows, counts, [], "v", "count", spread="id", buckets=8)
        tasks = placed.where("v = 0.5").selectExpr("spark_partition_id() as task", "at_or_below", "equal").groupBy("task").agg(
            F.count("*").alias("n"), F.min("at_or_below").alias("low"), F.max("at_or_below").alias("high"), F.min("equal").alias("equal")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(tasks) > 1 and sum(t["n"] for t in tasks) == 10_000
    assert {(t["low"], t["high"], t["equal"]) for t in tasks} == {(15_000, 15_000, 10_000)}
