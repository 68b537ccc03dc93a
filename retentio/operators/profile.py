"""Churn profiles and distribution summaries.

Wide per-column summaries are computed from one long (unpivoted) table, so a
single scan and one grouped aggregation serve every column instead of a pass per
column. Quantiles are exact and distributed (see :mod:`retentio.operators.ordering`).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentio import spec
from retentio.functions.columns import (band_bounds, band_label, gas_segment,
                                        right_closed_band)
from retentio.operators.ordering import exact_quantiles, row_positions, running_sums, with_counts_below
from retentio.session import materialize

# Right-closed business bands: inner edges per feature.
TENURE_EDGES = [365.0, 1095.0, 1825.0]
END_EDGES = [0.0, 90.0, 365.0]
BAND_EDGES = {
    "contract_tenure_days": TENURE_EDGES,
    "num_years_antig": [1.0, 3.0, 5.0],
    "days_until_contract_end": END_EDGES,
    "days_until_renewal": END_EDGES,
    "contract_age_ratio": [0.25, 0.5, 0.75],
}
BAND_FEATURES = ["contract_tenure_days", "num_years_antig", "days_until_contract_end",
                 "days_until_renewal", "contract_age_ratio"]

# Segment labels of the tenure and contract-end bands.
TENURE_LABELS = ["under 1 year", "1-3 years", "3-5 years", "5 years or more"]
END_LABELS = ["before reference", "within 3 months", "3-12 months", "over 1 year"]

CATEGORY_FEATURES = ["has_gas", "channel_sales", "origin_up", "contract_end_within_3m",
                     "renewal_within_3m"]
QUANTILE_FEATURES = [
    "nb_prod_act", "cons_12m", "cons_gas_12m", "cons_last_month", "forecast_cons_12m",
    "net_margin", "pow_max", "recent_consumption_change_log",
    "off_peak_energy_recent_change_rate", "off_peak_power_recent_change_rate",
    "forecast_off_peak_energy_change", "forecast_off_peak_power_change",
]
PEER_FEATURES = ["cons_12m", "cons_last_month", "net_margin", "pow_max", "contract_tenure_days",
                 "days_until_contract_end", "days_until_renewal",
                 "recent_consumption_change_log", "off_peak_energy_recent_change_rate"]

# Profiled features by group, with the names that reports show.
CATALOG = {
    "customer": {
        "has_gas": "Gas customer", "channel_sales": "Sales channel", "origin_up": "First campaign",
        "nb_prod_act": "Active products", "num_years_antig": "Years as customer"},
    "consumption and margin": {
        "cons_12m": "Electricity use, 12 months", "cons_gas_12m": "Gas use, 12 months",
        "cons_last_month": "Electricity use, last month", "forecast_cons_12m": "Forecast use, 12 months",
        "net_margin": "Net margin", "pow_max": "Subscribed power"},
    "contract lifecycle": {
        "contract_end_within_3m": "Contract ends within 3 months", "contract_tenure_days": "Days since contract start",
        "days_until_contract_end": "Days to contract end", "days_until_renewal": "Days to renewal",
        "renewal_within_3m": "Renewal within 3 months", "contract_age_ratio": "Share of contract elapsed"},
    "change signals": {
        "recent_consumption_change_log": "Recent change in use",
        "off_peak_energy_recent_change_rate": "Recent change in energy price",
        "off_peak_power_recent_change_rate": "Recent change in power price",
        "forecast_off_peak_energy_change": "Forecast change in energy price",
        "forecast_off_peak_power_change": "Forecast change in power price"},
}


def rate_triple(label: str = spec.LABEL) -> list[Column]:
    return [F.count(F.lit(1)).cast("long").alias("customer_count"),
            F.sum(label).cast("long").alias("churn_count"),
            F.avg(F.col(label).cast("double")).alias("churn_rate")]


def long_values(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (),
                name: str = "feature", value: str = "value") -> DataFrame:
    """Unpivots numeric columns into (keep..., name, value) rows, values as double."""
    cast = df.select(*keep, *[F.col(c).cast("double").alias(c) for c in columns])
    return cast.unpivot(list(keep), list(columns), name, value)


def numeric_feature_columns(df: DataFrame, exclude: Sequence[str] = (spec.LABEL,)) -> list[str]:
    """Double and integer columns in table order."""
    return [c for c, t in df.dtypes if t in ("double", "int", "bigint", "float")
            and c not in exclude]


# ---------------------------------------------------------------- overview tables

def dataset_overview(client_raw: DataFrame, price_raw: DataFrame, clean: DataFrame,
                     model: DataFrame, test_share: str = "0.2") -> DataFrame:
    """Headline counts of the raw and cleaned inputs, as (metric, value) rows."""
    from decimal import Decimal

    double_cols = [c for c, t in client_raw.dtypes if t in ("double", "float")]
    null_cells = sum([F.count_if(F.col(c).isNull() | (F.isnan(c) if c in double_cols
                                                       else F.lit(False)))
                      for c in client_raw.columns], F.lit(0))
    c = client_raw.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(spec.ID).alias("ids"),
                       null_cells.alias("nulls"))
    p = price_raw.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(spec.ID).alias("ids"))
    k = clean.agg(F.count(F.lit(1)).alias("rows"))
    share = F.lit(Decimal(test_share))
    m = model.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(spec.LABEL), F.lit(0)).alias("y"))
    test = F.ceil(F.col("n").cast("decimal(38,0)") * share)

    def stack(df, items):
        arr = F.array(*[F.struct(F.lit(n).alias("metric"), v.cast("double").alias("value"))
                        for n, v in items])
        return df.select(F.explode(arr).alias("r")).select("r.*")

    return (stack(c, [("client_rows", F.col("rows")),
                      ("client_columns", F.lit(len(client_raw.columns))),
                      ("client_distinct_ids", F.col("ids")),
                      ("client_null_cells", F.col("nulls"))])
            .unionByName(stack(p, [("price_rows", F.col("rows")),
                                   ("price_columns", F.lit(len(price_raw.columns))),
                                   ("price_distinct_ids", F.col("ids"))]))
            .unionByName(stack(k, [("clean_customers", F.col("rows"))]))
            .unionByName(stack(m, [("model_customers", F.col("n")),
                                   ("churn_count", F.col("y")),
                                   ("churn_rate", F.when(F.col("n") == 0, F.lit(0.0))
                                    .otherwise(F.col("y") / F.col("n"))),
                                   ("test_customers", test),
                                   ("train_customers", F.col("n") - test)])))


def feature_catalog(table: DataFrame) -> DataFrame:
    """One row per feature of ``CATALOG``: its names, share of nulls and range (none for categories)."""
    entries = [(f, label, group) for group, members in CATALOG.items() for f, label in members.items()]
    row = table.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(f).isNull()).alias(f"{f}__null") for f, _, _ in entries],
                    *[agg(F.col(f).cast("double")).alias(f"{f}__{agg.__name__}") for f, _, _ in entries
                      if f not in CATEGORY_FEATURES for agg in (F.min, F.max)])

    def entry(f: str, label: str, group: str) -> Column:
        numeric = f not in CATEGORY_FEATURES
        low, high = (F.col(f"{f}__{end}") if numeric else F.lit(None).cast("double") for end in ("min", "max"))
        return F.struct(
            F.lit(f).alias("feature"), F.lit(label).alias("feature_label"), F.lit(group).alias("feature_group"),
            F.lit("numeric" if numeric else "categorical").alias("feature_type"),
            F.coalesce(F.try_divide(F.col(f"{f}__null"), F.col("_n")), F.lit(0.0)).alias("missing_rate"),
            low.alias("min_value"), high.alias("max_value"))

    return row.select(F.explode(F.array(*[entry(*e) for e in entries])).alias("r")).select("r.*")


def label_distribution(model: DataFrame) -> DataFrame:
    """Count and share per class overall and per split; zero cells kept."""
    aggs = []
    for scope in ("all", "train", "test"):
        in_scope = F.lit(True) if scope == "all" else (F.col(spec.SPLIT) == scope)
        for y in (0, 1):
            aggs.append(F.count_if(in_scope & (F.col(spec.LABEL) == y)).alias(f"{scope}_{y}"))
    row = model.agg(*aggs)
    items = []
    for scope in ("all", "train", "test"):
        total = F.col(f"{scope}_0") + F.col(f"{scope}_1")
        for y in (0, 1):
            cnt = F.col(f"{scope}_{y}")
            items.append(F.struct(F.lit(scope).alias("scope"), F.lit(y).alias("churn"),
                                  cnt.cast("long").alias("customer_count"),
                                  F.when(total == 0, F.lit(0.0)).otherwise(cnt / total)
                                  .alias("share")))
    return row.select(F.explode(F.array(*items)).alias("r")).select("r.*")


def null_profile(df: DataFrame) -> DataFrame:
    """Null count and rate per column, worst first (ties by name)."""
    row = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"),
                             F.col(c).cast("long").alias("null_count"),
                             F.when(F.col("_n") == 0, F.lit(0.0))
                             .otherwise(F.col(c) / F.col("_n")).alias("null_rate"))
                    for c in df.columns])
    out = row.select(F.explode(arr).alias("r")).select("r.*")
    w = Window.partitionBy().orderBy(F.col("null_count").desc(), F.col("column_name").asc())
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


# ---------------------------------------------------------- distribution summaries

def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Counts, moments, exact quantiles, adjusted skewness, zero rate and negatives per column."""
    long = long_values(df, columns, name="column_name")
    v = F.col("value")
    n_all = F.count(F.lit(1))
    c = F.count(v)
    moments = long.groupBy("column_name").agg(
        n_all.alias("_rows"), c.cast("long").alias("count"),
        (n_all - c).cast("long").alias("missing"),
        F.count_distinct(v).cast("long").alias("distinct"),
        F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"),
        F.skewness(v).alias("_g1"),
        F.count_if(v == 0).alias("_zeros"), F.count_if(v < 0).cast("long").alias("negative_count"))
    qs = exact_quantiles(long, ["column_name"], "value",
                         {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99})
    cnt = F.col("count").cast("double")
    skew = (F.when(F.col("count") < 3, F.lit(None).cast("double"))
            .when(F.col("min") == F.col("max"), F.lit(0.0))
            .otherwise(F.col("_g1") * F.sqrt(cnt * (cnt - 1)) / (cnt - 2)))
    return moments.join(qs, "column_name", "left").select(
        "column_name", "count", "missing", "distinct", "mean", "std", "min", "p01", "p25", "p50",
        "p75", "p99", "max", skew.alias("skew"),
        F.when(F.col("_rows") == 0, F.lit(0.0)).otherwise(F.col("_zeros") / F.col("_rows"))
        .alias("zero_rate"), "negative_count")


def iqr_outliers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fences at 1.5 IQR and the count and share of values strictly outside them."""
    long = long_values(df, columns, name="column_name").filter(F.col("value").isNotNull())
    qs = exact_quantiles(long, ["column_name"], "value", {"q1": 0.25, "q3": 0.75})
    fences = qs.select("column_name", "q1", "q3", (F.col("q3") - F.col("q1")).alias("iqr"))
    ok = F.col("iqr") > 0
    fences = fences.select("*", F.when(ok, F.col("q1") - 1.5 * F.col("iqr")).alias("lower_fence"),
                           F.when(ok, F.col("q3") + 1.5 * F.col("iqr")).alias("upper_fence"))
    # One fence row per column.
    counted = (long.join(F.broadcast(fences.select("column_name", "lower_fence", "upper_fence")),
                         "column_name", "inner")
               .groupBy("column_name").agg(
                   F.count(F.lit(1)).alias("_n"),
                   F.count_if((F.col("value") < F.col("lower_fence"))
                              | (F.col("value") > F.col("upper_fence"))).alias("_out")))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    out = names.join(fences, "column_name", "left").join(counted, "column_name", "left")
    return out.select("column_name", "q1", "q3", "iqr", "lower_fence", "upper_fence",
                      F.when(ok, F.col("_out")).cast("long").alias("outlier_count"),
                      F.when(ok, F.col("_out") / F.col("_n")).alias("outlier_share"))


def peer_reference(train: DataFrame, features: Sequence[str] = tuple(PEER_FEATURES)) -> DataFrame:
    long = long_values(train, features)
    means = long.groupBy("feature").agg(F.avg("value").alias("mean"))
    qs = exact_quantiles(long, ["feature"], "value", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    return means.join(qs, "feature", "left").select("feature", "q1", "median", "q3", "mean")


def class_contrast(train: DataFrame, features: Sequence[str] | None = None) -> DataFrame:
    """Mean and median per class of every numeric feature, and churned-minus-retained gaps."""
    feats = list(features) if features is not None else numeric_feature_columns(train)
    long = long_values(train, feats, keep=[spec.LABEL])
    means = long.groupBy("feature").agg(
        F.avg(F.when(F.col(spec.LABEL) == 0, F.col("value"))).alias("mean_retained"),
        F.avg(F.when(F.col(spec.LABEL) == 1, F.col("value"))).alias("mean_churned"))
    med = exact_quantiles(long, ["feature", spec.LABEL], "value", {"median": 0.5})
    wide = med.groupBy("feature").agg(
        F.max(F.when(F.col(spec.LABEL) == 0, F.col("median"))).alias("median_retained"),
        F.max(F.when(F.col(spec.LABEL) == 1, F.col("median"))).alias("median_churned"))
    return means.join(wide, "feature", "left").select(
        "feature", "mean_retained", "median_retained", "mean_churned", "median_churned",
        (F.col("mean_churned") - F.col("mean_retained")).alias("mean_gap"),
        (F.col("median_churned") - F.col("median_retained")).alias("median_gap"))


# ------------------------------------------------------------- raw churn summaries

def raw_tenure_churn_summary(customers: DataFrame) -> DataFrame:
    """Churn by years-as-customer band; all five bands kept."""
    labels = ["3 years or less", "4 years", "5 years", "6 years", "7 years or more"]
    band = right_closed_band("num_years_antig", [3.0, 4.0, 5.0, 6.0])
    rows = customers.filter(F.col("num_years_antig").isNotNull()).select(
        band.alias("b"), F.col(spec.LABEL))
    row = rows.agg(*[F.count_if(F.col("b") == i).alias(f"n{i}") for i in range(5)],
                   *[F.sum(F.when(F.col("b") == i, F.col(spec.LABEL)).otherwise(0)).alias(f"y{i}")
                     for i in range(5)])
    arr = F.array(*[F.struct(F.lit(lab).alias("band"), F.lit(i).alias("band_order"),
                             F.col(f"n{i}").cast("long").alias("customer_count"),
                             F.col(f"y{i}").cast("long").alias("churn_count"),
                             F.when(F.col(f"n{i}") > 0, F.col(f"y{i}") / F.col(f"n{i}"))
                             .alias("churn_rate"))
                    for i, lab in enumerate(labels)])
    return row.select(F.explode(arr).alias("r")).select("r.*")


def raw_margin_churn_summary(customers: DataFrame, value: str = "margin_net_pow_ele") -> DataFrame:
    """Churn in four equal-sized groups ordered by value, then id (ties split by position)."""
    labels = ["bottom 25%", "25-50%", "50-75%", "top 25%"]
    rows = customers.filter(F.col(value).isNotNull()).select(spec.ID, value, spec.LABEL)
    n = rows.count()
    ranked = row_positions(rows, [], value, spec.ID, name="r")
    group = (F.when((F.col("r") == 1) | F.lit(n == 1), F.lit(1))
             .otherwise(F.ceil(F.lit(4) * (F.col("r") - 1) / F.lit(max(n - 1, 1))))).cast("int")
    out = ranked.select(group.alias("group_number"), spec.LABEL).groupBy("group_number").agg(
        *rate_triple())
    return out.select(band_label("group_number", ["", *labels]).alias("segment"), "group_number",
                      "customer_count", "churn_count", "churn_rate")


def raw_gas_churn_summary(customers: DataFrame) -> DataFrame:
    seg = gas_segment("has_gas")
    order = (F.when(seg == "no gas", 0).when(seg == "has gas", 1).otherwise(2)).cast("int")
    return (customers.select(seg.alias("segment"), order.alias("segment_order"), spec.LABEL)
            .groupBy("segment", "segment_order").agg(*rate_triple()))


# ------------------------------------------------------------------ churn profiles

def rate_by_category(train: DataFrame,
                     features: Sequence[str] = tuple(CATEGORY_FEATURES)) -> DataFrame:
    """Churn per category, null its own bucket, ordered by falling rate then count."""
    types = dict(train.dtypes)
    as_text = []
    for f in features:
        if types[f] == "string":
            as_text.append(F.col(f).alias(f))
        else:
            as_text.append(F.col(f).cast("int").cast("string").alias(f))
    long = train.select(spec.LABEL, *as_text).unpivot([spec.LABEL], list(features),
                                                       "feature", "bucket")
    out = long.groupBy("feature", "bucket").agg(*rate_triple())
    w = Window.partitionBy("feature").orderBy(F.col("churn_rate").desc(),
                                              F.col("customer_count").desc(),
                                              F.col("bucket").asc_nulls_last())
    return out.select("feature", "bucket", "customer_count", "churn_count", "churn_rate",
                      (F.row_number().over(w) - 1).cast("int").alias("bucket_order"))


def _distinct_ok(long: DataFrame) -> DataFrame:
    """Features with at least two distinct non-null values."""
    return (long.filter(F.col("value").isNotNull()).groupBy("feature")
            .agg(F.count_distinct("value").alias("_d")).filter(F.col("_d") >= 2).select("feature"))


def rate_by_band(train: DataFrame, features: Sequence[str] = tuple(BAND_FEATURES),
                 edges: dict | None = None) -> DataFrame:
    """Churn per fixed right-closed band; nulls and empty bands left out."""
    edges = edges or BAND_EDGES
    long = long_values(train, features, keep=[spec.LABEL]).filter(F.col("value").isNotNull())
    band = F.lit(None).cast("int")
    lower = F.lit(None).cast("double")
    upper = F.lit(None).cast("double")
    for f in features:
        b = right_closed_band("value", edges[f])
        lo, up = band_bounds("band_order", edges[f])
        band = F.when(F.col("feature") == f, b).otherwise(band)
        lower = F.when(F.col("feature") == f, lo).otherwise(lower)
        upper = F.when(F.col("feature") == f, up).otherwise(upper)
    out = (long.join(_distinct_ok(long), "feature", "left_semi")
           .withColumn("band_order", band)
           .groupBy("feature", "band_order").agg(*rate_triple()))
    return out.select("feature", "band_order", lower.alias("lower"), upper.alias("upper"),
                      "customer_count", "churn_count", "churn_rate")


def rate_by_quantile(train: DataFrame, features: Sequence[str] = tuple(QUANTILE_FEATURES),
                     q: int = 5) -> DataFrame:
    """Churn per value quintile; equal edges merge; the first bucket includes the minimum."""
    long = long_values(train, features, keep=[spec.LABEL]).filter(F.col("value").isNotNull())
    probs = {f"e{i}": i / q for i in range(q + 1)}
    qs = exact_quantiles(long, ["feature"], "value", probs)
    edges = qs.select("feature", F.array_sort(F.array_distinct(
        F.array(*[F.col(f"e{i}") for i in range(q + 1)]))).alias("edges"))
    edges = edges.join(_distinct_ok(long), "feature", "left_semi")
    inner = F.slice("edges", 2, F.size("edges") - 2)
    # One edge row per feature.
    bucketed = (long.join(F.broadcast(edges), "feature", "inner")
                .withColumn("bucket_order",
                            F.size(F.filter(inner, lambda e: e < F.col("value"))).cast("int")))
    out = bucketed.groupBy("feature", "bucket_order").agg(
        F.first("edges").alias("edges"), *rate_triple())
    return out.select("feature", "bucket_order",
                      F.element_at("edges", F.col("bucket_order") + 1).alias("lower"),
                      F.element_at("edges", F.col("bucket_order") + 2).alias("upper"),
                      "customer_count", "churn_count", "churn_rate")


def feature_churn_profile(categories: DataFrame, bands: DataFrame,
                          quantiles: DataFrame) -> DataFrame:
    """The three profile kinds in one catalog table."""
    cat = categories.select("feature", F.lit("categorical").alias("feature_type"), "bucket",
                            "bucket_order", F.lit(None).cast("double").alias("lower"),
                            F.lit(None).cast("double").alias("upper"), "customer_count",
                            "churn_count", "churn_rate")
    band = bands.select("feature", F.lit("band").alias("feature_type"),
                        F.lit(None).cast("string").alias("bucket"),
                        F.col("band_order").alias("bucket_order"), "lower", "upper",
                        "customer_count", "churn_count", "churn_rate")
    quant = quantiles.select("feature", F.lit("quantile").alias("feature_type"),
                             F.lit(None).cast("string").alias("bucket"), "bucket_order", "lower",
                             "upper", "customer_count", "churn_count", "churn_rate")
    allp = cat.unionByName(band).unionByName(quant)
    return allp.withColumn("feature_count", F.size(F.collect_set("feature").over(
        Window.partitionBy())).cast("int"))


def segment_bands(df: DataFrame) -> DataFrame:
    """Tenure and contract-end segment labels; rows with either value null are dropped."""
    return (df.filter(F.col("contract_tenure_days").isNotNull()
                      & F.col("days_until_contract_end").isNotNull())
            .withColumn("tenure_band", band_label(right_closed_band("contract_tenure_days",
                                                                   TENURE_EDGES), TENURE_LABELS))
            .withColumn("end_band", band_label(right_closed_band("days_until_contract_end",
                                                                 END_EDGES), END_LABELS)))


def risk_segment_matrix(train: DataFrame) -> DataFrame:
    """Churn rate per tenure band and days-to-end band; observed cells only."""
    return segment_bands(train).groupBy("tenure_band", "end_band").agg(*rate_triple())


def segment_pivot(matrix: DataFrame, min_customers: int = 30) -> DataFrame:
    """Cross-tab of churn rates, showing cells with at least ``min_customers``."""
    names = ["rate_before_reference", "rate_within_3_months", "rate_3_12_months",
             "rate_over_1_year"]
    shown = matrix.filter(F.col("customer_count") >= min_customers)
    return shown.groupBy("tenure_band").agg(
        *[F.max(F.when(F.col("end_band") == lab, F.col("churn_rate"))).alias(n)
          for lab, n in zip(END_LABELS, names)],
        F.sum("customer_count").cast("long").alias("customers_shown"))


def extreme_segments(profile: DataFrame, base_rate: float, min_customers: int = 30) -> DataFrame:
    """Per feature, the highest- and lowest-churn bucket among buckets with enough customers
    (all buckets when none has), with gaps to the base rate. Ties go to the lower order."""
    w = Window.partitionBy("feature")
    cand = (profile.withColumn("_any", F.max((F.col("customer_count") >= min_customers)
                                             .cast("int")).over(w))
            .filter((F.col("_any") == 0) | (F.col("customer_count") >= min_customers)))
    out = cand.groupBy("feature").agg(
        F.max_by(F.struct("bucket_order", "churn_rate"),
                 F.struct(F.col("churn_rate"), -F.col("bucket_order"))).alias("hi"),
        F.min_by(F.struct("bucket_order", "churn_rate"),
                 F.struct(F.col("churn_rate"), F.col("bucket_order"))).alias("lo"))
    b = F.lit(float(base_rate))
    return out.select("feature", F.col("hi.bucket_order").cast("int").alias("high_order"),
                      F.col("hi.churn_rate").alias("high_rate"),
                      (F.col("hi.churn_rate") - b).alias("high_gap"),
                      F.col("lo.bucket_order").cast("int").alias("low_order"),
                      F.col("lo.churn_rate").alias("low_rate"),
                      (F.col("lo.churn_rate") - b).alias("low_gap"))


def frequency_relabel(train: DataFrame,
                      prefixes: dict | None = None, missing_label: str = "no information") -> DataFrame:
    """Readable labels for opaque codes, numbered by falling frequency (ties by code)."""
    prefixes = prefixes or {"channel_sales": "channel", "origin_up": "origin"}
    long = train.select(*prefixes.keys()).unpivot([], list(prefixes.keys()), "feature", "code")
    counts = (long.filter(F.col("code").isNotNull()).groupBy("feature", "code")
              .agg(F.count(F.lit(1)).cast("long").alias("customer_count")))
    numbered = counts.filter(F.col("code") != "MISSING")
    w = Window.partitionBy("feature").orderBy(F.col("customer_count").desc(), F.col("code").asc())
    prefix = F.lit(None).cast("string")
    for f, p in prefixes.items():
        prefix = F.when(F.col("feature") == f, F.lit(p)).otherwise(prefix)
    lab = numbered.withColumn("label", F.concat(prefix, F.lit(" "),
                                                F.row_number().over(w).cast("string")))
    miss = counts.filter(F.col("code") == "MISSING").withColumn("label", F.lit(missing_label))
    return lab.unionByName(miss).select("feature", "code", "label", "customer_count")


def labelled_churn_profile(train: DataFrame, unknown: str = "no information") -> DataFrame:
    """Churn per readable label: spellings of one answer are merged, unknown ones keep their text."""
    def label(feature: str) -> Column:
        text = F.col(feature).cast("string")
        if feature == "has_gas":
            token = F.lower(text)
            read = F.when(token.isin("t", "true", "1"), "has gas").when(token.isin("f", "false", "0"), "electricity only")
        else:
            read = F.when(F.col(feature).cast("double") == 1, "yes").when(F.col(feature).cast("double") == 0, "no")
        return F.when(text.isNull() | (text == "MISSING"), unknown).otherwise(F.coalesce(read, text)).alias(feature)

    flags, codes = ["has_gas", "contract_end_within_3m", "renewal_within_3m"], ["channel_sales", "origin_up"]
    plain = train.select(spec.LABEL, *map(label, flags)).unpivot([spec.LABEL], flags, "feature", "label").groupBy(
        "feature", "label").agg(*rate_triple()[:2])
    coded = train.select(spec.LABEL, *codes).unpivot([spec.LABEL], codes, "feature", "code").groupBy("feature", "code").agg(*rate_triple()[:2])
    names = frequency_relabel(train, missing_label=unknown).select("feature", "code", "label")
    coded = coded.join(names, ["feature", "code"], "left").select(
        "feature", F.coalesce("label", F.lit(unknown)).alias("label"), "customer_count", "churn_count")
    out = plain.unionByName(coded).groupBy("feature", "label").agg(
        F.sum("customer_count").alias("customer_count"), F.sum("churn_count").alias("churn_count")).withColumn(
        "churn_rate", F.col("churn_count") / F.col("customer_count"))
    order = Window.partitionBy("feature").orderBy(F.desc("churn_rate"), F.desc("customer_count"), "label")
    return out.withColumn("label_order", F.row_number().over(order) - 1)


def missed_churner_profile(churners: DataFrame, numeric: Sequence[str], categories: Sequence[str]) -> DataFrame:
    """How the churners that a model caught differ from those it missed (``caught`` true or false), per feature.

    The difference of a number is the widest gap between the two distributions, that of a
    category half the sum of all gaps between shares. Values count to six decimals.
    """
    sides, features = {"caught": F.col("caught"), "missed": ~F.col("caught")}, [*numeric, *categories]
    row = churners.agg(*(F.count_if(is_side).alias(side) for side, is_side in sides.items()),
                       *(F.count_if(is_side & F.col(f).isNull()).alias(f"{side}__{f}") for side, is_side in sides.items() for f in features))
    nulls = row.select(F.explode(F.array(*(F.struct(
        F.lit(f).alias("feature"), *(F.col(side).alias(f"{side}_count") for side in sides),
        *(F.try_divide(f"{side}__{f}", side).alias(f"{side}_null_rate") for side in sides)) for f in features))).alias("r")).select("r.*")

    numbers = long_values(churners, numeric, ["caught"]).where("value is not null").withColumn("value", F.round("value", 6))
    medians = exact_quantiles(numbers, ["feature", "caught"], "value", {"median": 0.5}).groupBy("feature").agg(
        *(F.max(F.when(is_side, F.col("median"))).alias(f"{side}_median") for side, is_side in sides.items()))

    def counted(values: DataFrame) -> tuple[DataFrame, DataFrame]:
        counts = values.groupBy("feature", "value").agg(*(F.count_if(is_side).alias(side) for side, is_side in sides.items()))
        return counts, counts.groupBy("feature").agg(*(F.sum(side).alias(f"all_{side}") for side in sides))

    def gap(prefix: str) -> Column:
        return F.abs(F.try_divide(f"{prefix}caught", "all_caught") - F.try_divide(f"{prefix}missed", "all_missed"))

    counts, totals = counted(numbers)
    wide = running_sums(counts, ["feature"], ["value"], list(sides)).join(totals, "feature").groupBy("feature").agg(
        F.round(F.max(gap("cum_")), 9).alias("difference"))
    counts, totals = counted(churners.select("caught", *categories).unpivot(["caught"], list(categories), "feature", "value").where("value is not null"))
    apart = counts.join(totals, "feature").groupBy("feature").agg(F.round(F.sum(gap("")) / 2, 9).alias("difference"))
    out = nulls.join(medians, "feature", "left").join(wide.unionByName(apart), "feature", "left")
    order = Window.partitionBy().orderBy(F.desc_nulls_last("difference"), "feature")  # one row per feature
    return out.select("feature", "caught_count", "missed_count", "caught_null_rate", "missed_null_rate", "caught_median",
                      "missed_median", "difference", F.row_number().over(order).alias("difference_rank"))


def price_change_churn_profile(train: DataFrame,
                               rate: str = "off_peak_energy_recent_change_rate") -> DataFrame:
    r = F.col(rate)
    direction = (F.when(r.isNull(), "unknown").when(r > 0, "increase").when(r < 0, "decrease")
                 .otherwise("unchanged"))
    return (train.select(direction.alias("direction"), r.alias("_r"), spec.LABEL)
            .groupBy("direction").agg(*rate_triple(), F.avg("_r").alias("mean_change")))


def segment_score_profile(scored: DataFrame, score: str = "predicted_probability",
                          label: str = "y_true") -> DataFrame:
    return (segment_bands(scored).groupBy("tenure_band", "end_band").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.avg(score).alias("mean_score"), F.avg(F.col(label).cast("double")).alias("observed_rate"))
        .withColumn("gap", F.col("mean_score") - F.col("observed_rate")))


# ------------------------------------------------------------------- rank correlation

def spearman_to_target(train: DataFrame, features: Sequence[str] | None = None,
                       label: str = spec.LABEL) -> DataFrame:
    """Rank correlation of each numeric feature with the 0/1 label, strongest first.

    Rows are counted per distinct value before anything is ranked, so a common value is one
    row. Ranks of a two-valued label are a straight line of the label, which leaves the
    correlation as it is; average ranks have the mean (n + 1) / 2.
    """
    feats = list(features) if features is not None else numeric_feature_columns(train, (label,))
    counts = (long_values(train, feats, keep=[label]).filter(F.col("value").isNotNull() & F.col(label).isNotNull())
              .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("_m"), F.sum(F.col(label).cast("long")).alias("_p")))
    totals = counts.groupBy("feature").agg(F.sum("_m").alias("_n"), F.sum("_p").alias("_pos"))
    n, pos = F.col("_n"), F.col("_pos")
    # One totals row per feature.
    away = (running_sums(counts, ["feature"], ["value"], ["_m"]).join(F.broadcast(totals), "feature")
            .withColumn("_d", F.col("cum__m") - (F.col("_m") - 1) / 2.0 - (n + 1) / 2.0))
    sums = away.groupBy("feature", "_n", "_pos").agg(F.sum(F.col("_p") * F.col("_d")).alias("_xy"),
                                                     F.sum(F.col("_m") * F.col("_d") * F.col("_d")).alias("_xx"))
    rho = sums.select("feature", F.try_divide("_xy", F.sqrt(F.col("_xx") * pos * ((n - pos) / n))).alias("rho"))
    names = train.sparkSession.createDataFrame([(f,) for f in feats], "feature string")
    out = names.join(rho, "feature", "left")
    w = Window.partitionBy().orderBy(F.abs("rho").desc_nulls_last(), F.col("feature").asc())
    return out.select("feature", "rho", F.row_number().over(w).cast("int").alias("rank"))


def _rank_products(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, needs: list[int]):
    """For ``mapInArrow`` over lists of ``(column, first, less)``: a partition's sums of products for each pair.

    ``left`` and ``right`` have the column of each side, and which of its rankings counts.
    Ranking ``k`` leaves out rows without a value in column ``needs[k]``; ``sizes`` has the
    rows of each column and ranking.
    """
    width, kinds = sizes.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((3, left.shape[1]))
        for batch in batches:
            for at in range(0, len(batch), 1000):
                lists = batch.column(0).slice(at, 1000)
                entries = lists.flatten()
                row, column = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), entries.field(0).to_numpy()
                first, less = entries.field(1).to_numpy(), entries.field(2).flatten().to_numpy().reshape(len(row), kinds - 1)
                known = np.zeros((len(lists), width), dtype=bool)
                known[row, column] = True
                # Average ranks less their mean, so that nulls may count as 0.
                away = np.zeros((len(lists), width, kinds))
                away[row, column, 0] = first
                away[row, column, 1:] = first[:, None] - less
                away[row, column] = (away[row, column] - sizes[column]) / 2
                away[:, :, 1:] *= known[:, None, needs]
                x, y = away[:, left[0], left[1]], away[:, right[0], right[1]]
                total += [np.einsum("ij,ij->j", a, b) for a, b in ((x, y), (x, x), (y, y))]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(left.shape[1], dtype=np.int32)), *map(pa.array, total)], names=["pair", "xy", "xx", "yy"])
    return run


def spearman_pairs(train: DataFrame, features: Sequence[str] | None = None,
                   threshold: float = 0.90, label: str = spec.LABEL) -> DataFrame:
    """Rank correlation of every unordered feature pair over rows where both are present.

    Each feature is sorted once. That gives its ranks, and how much less they are without the
    rows in which other features are null, since such rows don't count for those pairs. A
    row's ranks then meet in one list, and each partition adds up their products.
    """
    feats = list(features) if features is not None else numeric_feature_columns(train, (label,))
    pairs = [(a, b) for a in range(len(feats)) for b in range(a + 1, len(feats))]
    rows = materialize(train.select(F.monotonically_increasing_id().alias("_id"), *[F.col(c).cast("double").alias(c) for c in feats]))
    # Equal for features that are null in the same rows, null for those without nulls.
    gaps = list(rows.agg(*[F.bit_xor(F.when(F.col(c).isNull(), F.xxhash64("_id"))).alias(c) for c in feats]).first())
    needs = [gaps.index(g) for g in dict.fromkeys(gaps) if g is not None]
    kind = {gaps[c]: k for k, c in enumerate(needs, start=1)}
    left, right = (np.array([(a, 0 if gaps[b] in (None, gaps[a]) else kind[gaps[b]]) for a, b in side], dtype=int).reshape(-1, 2).T
                   for side in (pairs, [(b, a) for a, b in pairs]))

    counted = [f"n{k}" for k in range(len(needs) + 1)]
    values = rows.select("_id", *(F.col(feats[c]).isNotNull().cast("int").alias(n) for c, n in zip(needs, counted[1:])), F.explode(F.array(*[
        F.struct(F.lit(i).alias("column"), F.col(c).alias("value")) for i, c in enumerate(feats)])).alias("c")).select("*", "c.*").where("value is not null")
    counts = materialize(values.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n0"), *(F.sum(n).alias(n) for n in counted[1:])))
    sizes = np.zeros((len(feats), len(counted)))
    for column, *n in counts.groupBy("column").agg(*(F.sum(n) for n in counted)).collect():  # one row per feature
        sizes[column] = n
    # Twice the average rank less one is whole. Few rows have nulls, so the differences are short.
    first, *others = [2 * F.col(f"at_or_below_{n}") - F.col(f"equal_{n}") for n in counted]
    short = "int" if sizes.max(initial=0) < 1 << 30 else "long"
    less = F.array(*((first - other).cast(short) for other in others)).cast(f"array<{short}>")
    ranked = with_counts_below(values.select("_id", "column", "value"), counts, ["column"], "value", counted, spread="_id")
    vectors = ranked.groupBy("_id").agg(F.collect_list(F.struct("column", first.alias("first"), less.alias("less"))).alias("ranks")).select("ranks")
    sums = vectors.mapInArrow(_rank_products(left, right, sizes, needs), "pair int, xy double, xx double, yy double").groupBy("pair").agg(
        *[F.sum(c).alias(c) for c in ("xy", "xx", "yy")])
    names = train.sparkSession.createDataFrame([(i, feats[a], feats[b]) for i, (a, b) in enumerate(pairs)], "pair int, feature_a string, feature_b string")
    return names.join(sums, "pair", "left").withColumn("rho", F.try_divide("xy", F.sqrt("xx") * F.sqrt("yy"))).select(
        "feature_a", "feature_b", "rho", F.coalesce(F.abs("rho") >= threshold, F.lit(False)).alias("high"))
