"""Profiles and distribution summaries equal pandas' on made-up customers with ties, nulls and rare values."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from retentio.operators import approx, profile

SCHEMA = ("id string, split string, use double, change double, contract_tenure_days int, days_until_contract_end int, "
          "channel_sales string, flag double, churn int")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    return [(f"{i:04x}", rng.choice(["train", "test"]), rng.choice([None, 0.0, -2.5, round(rng.lognormvariate(3, 2), 2)]),
             rng.choice([None, 0.0, 0.5, -0.25]), rng.choice([None, 100, 365, 366, 1095, 1800, 4000]),
             rng.choice([None, -5, 0, 1, 90, 200, 365, 366]), rng.choice([None, "MISSING", "b", "a", "b"]),
             rng.choice([None, 0.0, 1.0]), int(rng.random() < 0.3)) for i in range(400)]


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def frame(rows):
    return pd.DataFrame(rows, columns=[c.split()[0] for c in SCHEMA.split(", ")])


def by(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in df.collect()}


def same_rates(row, churn):
    assert (row["customer_count"], row["churn_count"]) == (len(churn), churn.sum())
    assert row["churn_rate"] == pytest.approx(churn.mean())


def test_numeric_summary(table, frame):
    for name, r in by(profile.numeric_summary(table, ["use", "change"]), "column_name").items():
        v = frame[name].astype(float)
        want = {"count": v.count(), "missing": v.isna().sum(), "distinct": v.nunique(), "mean": v.mean(), "std": v.std(),
                "min": v.min(), "max": v.max(), "skew": v.skew(), "zero_rate": (v == 0).mean(), "negative_count": (v < 0).sum()}
        want |= {f"p{int(q * 100):02d}": v.quantile(q) for q in (0.01, 0.25, 0.5, 0.75, 0.99)}
        assert {k: r[k] for k in want} == pytest.approx(want)


def test_outlier_fences(spark, table, frame):
    r = profile.iqr_outliers(table, ["use"]).first()
    v = frame["use"].dropna()
    low, high = v.quantile(0.25), v.quantile(0.75)
    low, high = low - 1.5 * (high - low), high + 1.5 * (high - low)
    out = ((v < low) | (v > high)).sum()
    assert (r["lower_fence"], r["upper_fence"], r["outlier_count"], r["outlier_share"]) == pytest.approx((low, high, out, out / len(v)))
    flat = profile.iqr_outliers(spark.createDataFrame([(1.0,)] * 9 + [(5.0,)], "v double"), ["v"]).first()
    assert flat["iqr"] == 0 and flat["outlier_count"] is None and flat["lower_fence"] is None


def test_peers_and_classes(table, frame):
    r = profile.peer_reference(table, ["use"]).first()
    v = frame["use"]
    assert tuple(r)[1:] == pytest.approx((v.quantile(0.25), v.median(), v.quantile(0.75), v.mean()))
    r = profile.class_contrast(table, ["use"]).first()
    kept, left = v[frame["churn"] == 0], v[frame["churn"] == 1]
    assert tuple(r)[1:] == pytest.approx((kept.mean(), kept.median(), left.mean(), left.median(),
                                          left.mean() - kept.mean(), left.median() - kept.median()))


def test_rates_by_category(table, frame):
    got = by(profile.rate_by_category(table, ["channel_sales", "flag"]), "feature", "bucket")
    assert len(got) == 7
    for (feature, bucket), r in got.items():
        known = frame[feature].map(lambda v, f=feature: None if pd.isna(v) else v if f == "channel_sales" else str(int(v))).astype(object)
        same_rates(r, frame["churn"][known.isna() if bucket is None else known == bucket])
    order = sorted((r for k, r in got.items() if k[0] == "channel_sales"), key=lambda r: r["bucket_order"])
    assert [r["churn_rate"] for r in order] == sorted((r["churn_rate"] for r in order), reverse=True)


def test_rates_by_band_close_on_the_right(table, frame):
    edges = [None, 365.0, 1095.0, 1825.0, None]
    got = by(profile.rate_by_band(table, ["contract_tenure_days"]), "band_order")
    assert sorted(got) == [0, 1, 2, 3]
    for i, r in got.items():
        assert (r["lower"], r["upper"]) == (edges[i], edges[i + 1])
        v = frame["contract_tenure_days"]
        same_rates(r, frame["churn"][(v > (edges[i] or -1e9)) & (v <= (edges[i + 1] or 1e9))])


def test_rates_by_quantile_merge_equal_edges(table, frame):
    got = by(profile.rate_by_quantile(table, ["use"]), "bucket_order")
    cut = pd.qcut(frame["use"], 5, duplicates="drop")
    assert len(got) == len(cut.cat.categories) < 5
    for i, r in got.items():
        same_rates(r, frame["churn"][cut.cat.codes == i])
        assert r["upper"] == pytest.approx(cut.cat.categories[i].right, abs=0.01)


def test_segments(table, frame):
    matrix = profile.risk_segment_matrix(table)
    got = by(matrix, "tenure_band", "end_band")
    known = frame.dropna(subset=["contract_tenure_days", "days_until_contract_end"])
    tenure = pd.cut(known["contract_tenure_days"], [-1e9, 365, 1095, 1825, 1e9], labels=profile.TENURE_LABELS)
    end = pd.cut(known["days_until_contract_end"], [-1e9, 0, 90, 365, 1e9], labels=profile.END_LABELS)
    for (t, e), r in got.items():
        same_rates(r, known["churn"][(tenure == t) & (end == e)])
    assert sum(r["customer_count"] for r in got.values()) == len(known)
    pivot = by(profile.segment_pivot(matrix, 20), "tenure_band")
    for t, r in pivot.items():
        shown = {e: x for (band, e), x in got.items() if band == t and x["customer_count"] >= 20}
        assert r["customers_shown"] == sum(x["customer_count"] for x in shown.values())
        assert [r[2 - 1 + i] for i in range(4)] == [shown[e]["churn_rate"] if e in shown else None for e in profile.END_LABELS]
    scored = by(profile.segment_score_profile(table.selectExpr("*", "0.25 as predicted_probability", "churn as y_true")),
                "tenure_band", "end_band")
    assert {k: r["gap"] for k, r in scored.items()} == pytest.approx({k: 0.25 - r["churn_rate"] for k, r in got.items()})


def test_extreme_segments_need_enough_customers(spark):
    rows = [("f", 0, 50, 0.2), ("f", 1, 50, 0.1), ("f", 2, 50, 0.2), ("f", 3, 5, 0.9), ("small", 0, 3, 0.5), ("small", 1, 4, 0.0)]
    got = by(profile.extreme_segments(spark.createDataFrame(
        rows, "feature string, bucket_order int, customer_count long, churn_rate double"), 0.15), "feature")
    assert tuple(got["f"])[1:] == pytest.approx((0, 0.2, 0.05, 1, 0.1, -0.05))
    assert tuple(got["small"])[1:] == pytest.approx((0, 0.5, 0.35, 1, 0.0, -0.15))


def test_codes_are_numbered_by_frequency(spark):
    codes = spark.createDataFrame([("z",), ("z",), ("b",), ("a",), ("MISSING",), ("MISSING",), ("MISSING",), (None,)], "c string")
    got = {r["code"]: (r["label"], r["customer_count"]) for r in profile.frequency_relabel(codes, {"c": "channel"}).collect()}
    assert got == {"z": ("channel 1", 2), "a": ("channel 2", 1), "b": ("channel 3", 1), "MISSING": ("no information", 3)}


def test_price_changes(table, frame):
    got = by(profile.price_change_churn_profile(table, "change"), "direction")
    for name, mask in {"unknown": frame["change"].isna(), "increase": frame["change"] > 0, "decrease": frame["change"] < 0,
                       "unchanged": frame["change"] == 0}.items():
        same_rates(got[name], frame["churn"][mask])
    assert got["decrease"]["mean_change"] == -0.25 and got["unknown"]["mean_change"] is None


def test_labels_and_nulls(table, frame):
    got = by(profile.label_distribution(table), "scope", "churn")
    for (scope, y), r in got.items():
        own = frame if scope == "all" else frame[frame["split"] == scope]
        assert r["customer_count"] == (own["churn"] == y).sum() and r["share"] == pytest.approx((own["churn"] == y).mean())
    nulls = profile.null_profile(table).orderBy("rank").collect()
    want = sorted(((-frame[c].isna().sum(), c) for c in frame.columns))
    assert [(-r["null_count"], r["column_name"]) for r in nulls] == want
    assert nulls[0]["null_rate"] == pytest.approx(-want[0][0] / 400)


def test_margin_quarters_split_ties_by_position(table, frame):
    got = by(profile.raw_margin_churn_summary(table, "use"), "group_number")
    known = frame.dropna(subset=["use"]).sort_values(["use", "id"])
    place = pd.Series(range(len(known)), index=known.index)
    quarter = pd.qcut(place, 4, labels=False) + 1
    for g, r in got.items():
        same_rates(r, known["churn"][quarter == g])
    assert got[1]["segment"] == "bottom 25%" and got[4]["segment"] == "top 25%"


def test_overview_counts(spark):
    clients = spark.createDataFrame([("a", 1.0), ("a", float("nan")), ("b", None)], "id string, v double")
    prices = spark.createDataFrame([("a", 1), ("c", 1)], "id string, p int")
    model = spark.createDataFrame([("a", 1), ("b", 0), ("c", 0), ("d", 0), ("e", 0), ("f", 0)], "id string, churn int")
    got = {r["metric"]: r["value"] for r in profile.dataset_overview(clients, prices, model.limit(4), model).collect()}
    assert got == pytest.approx({
        "client_rows": 3, "client_columns": 2, "client_distinct_ids": 2, "client_null_cells": 2, "price_rows": 2,
        "price_columns": 2, "price_distinct_ids": 2, "clean_customers": 4, "model_customers": 6, "churn_count": 1,
        "churn_rate": 1 / 6, "test_customers": 2, "train_customers": 4})


def test_approximate_aggregates_are_exact_on_few_rows(spark, table, frame):
    got = by(approx.approx_column_percentiles(table, ["use"]), "column_name")["use"]
    values = sorted(frame["use"].dropna())
    assert got["count"] == len(values)
    assert all(got[n] == values[max(0, -(-int(q * 100) * len(values) // 100) - 1)] for n, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)))
    ids = [spark.createDataFrame([(i,) for i in part], "id string") for part in ("aabc", "bccd")]
    assert {r["measure"]: r["approx_count"] for r in approx.approx_distinct_ids(*ids).collect()} == {
        "client_ids": 3, "price_ids": 3, "both": 2}
