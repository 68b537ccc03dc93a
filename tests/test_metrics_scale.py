"""Score metrics at sizes that tests can't hold, by their arithmetic and their plans."""

from __future__ import annotations

from pyspark.sql import functions as F

from retentio.operators import approx, metrics


def test_row_counts_beyond_int(spark):
    n = 3_000_000_001
    rows = spark.range(1, 101).select(F.col("id").cast("int").alias("pct"))
    got = {r["pct"]: r["rows"] for r in rows.select("pct", metrics.rows_in_percent(n, F.col("pct")).alias("rows")).collect()}
    assert got == {p: -(-n * p // 100) for p in range(1, 101)}


def test_ungrouped_curve_has_no_window_over_all_scores(spark):
    scores = spark.createDataFrame([(0.9, 1), (0.5, 0), (0.5, 1), (0.1, 0)], "s double, y int")
    points = metrics.curve_points(scores, [], "s", "y").orderBy(F.desc("threshold")).collect()
    assert [(p["threshold"], p["c"], p["tp"], p["n_all"], p["n_pos"]) for p in points] == [
        (0.9, 1, 1, 4, 2), (0.5, 3, 2, 4, 2), (0.1, 4, 2, 4, 2)]


def test_groups_of_nulls_keep_their_row(spark):
    rows = spark.createDataFrame([("a", None), ("b", 2.0), ("b", 4.0)], "g string, v double")
    got = {r["g"]: (r["rows"], r["mid"]) for r in approx.approx_quantiles(rows, ["g"], "v", {"mid": 0.5}).collect()}
    assert got == {"a": (0, None), "b": (2, 2.0)}
