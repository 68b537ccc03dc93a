"""Data-quality checks that return report tables.

Each check is one or two aggregations over the data, so its cost does not grow
with the number of rules or columns checked. Callers that want a hard stop raise
from the report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentio import spec
from retentio.functions.columns import date_lit, trim_all

_INF = float("inf")


def _stack(df: DataFrame, rows: Sequence[tuple[str, Column]], name_col: str, value_col: str,
           value_type: str = "long") -> DataFrame:
    """Turns one aggregate row into (name, value) rows."""
    arr = F.array(*[F.struct(F.lit(n).alias("n"), v.cast(value_type).alias("v")) for n, v in rows])
    return df.select(F.explode(arr).alias("_r")).select(
        F.col("_r.n").alias(name_col), F.col("_r.v").alias(value_col))


def duplicate_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: total_rows, surplus_full_rows, surplus_key_rows.

    Two partial aggregations (whole rows, then keys); nulls compare equal and text
    compares exactly.
    """
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = distinct_rows.groupBy(*keys).agg(F.sum("_copies").alias("_rows"),
                                               F.count(F.lit(1)).alias("_versions"))
    total = F.coalesce(F.sum("_rows"), F.lit(0)).cast("long")
    return per_key.agg(total.alias("total_rows"),
                       (total - F.coalesce(F.sum("_versions"), F.lit(0))).cast("long")
                       .alias("surplus_full_rows"),
                       (total - F.count(F.lit(1))).cast("long").alias("surplus_key_rows"))


def key_duplicates(client_raw: DataFrame, price_raw: DataFrame) -> DataFrame:
    c = duplicate_counts(client_raw, [spec.ID]).select(
        F.lit("client_data").alias("table_name"), F.lit("id").alias("key_columns"), "*")
    p = duplicate_counts(price_raw, ["id", "price_date"]).select(
        F.lit("price_data").alias("table_name"), F.lit("id,price_date").alias("key_columns"), "*")
    return c.unionByName(p)


def _any(preds: Sequence[Column]) -> Column:
    out = F.lit(False)
    for p in preds:
        out = out | F.coalesce(p, F.lit(False))
    return out


def range_rules(client_raw: DataFrame, price_raw: DataFrame) -> DataFrame:
    """Rows that break value-range rules; repeated rows count each time."""
    client_doubles = [n for n, t in spec.CLIENT_RAW_COLUMNS if t == "double"]
    non_negative = ["cons_12m", "cons_gas_12m", "cons_last_month", "forecast_cons_12m",
                    "forecast_cons_year", "forecast_meter_rent_12m", "imp_cons", "pow_max",
                    "nb_prod_act", "num_years_antig"]
    c = client_raw.agg(
        F.count_if(_any([F.abs(F.col(x)) == _INF for x in client_doubles])).alias("client_infinite"),
        F.count_if(_any([F.col(x) < 0 for x in non_negative])).alias("client_negative"),
        F.count_if(~F.coalesce(F.col("churn").isin(0, 1), F.lit(False))).alias("churn_outside"),
        F.count_if(~F.coalesce(F.col("has_gas").isin("t", "f"), F.lit(False)))
        .alias("has_gas_outside"))
    p = price_raw.agg(
        F.count_if(_any([F.abs(F.col(x)) == _INF for x in spec.PRICE_COLUMNS])).alias("price_infinite"),
        F.count_if(_any([F.col(x) < 0 for x in spec.PRICE_COLUMNS])).alias("price_negative"))
    crow = _stack(c, [(n, F.col(n)) for n in
                      ["client_infinite", "client_negative", "churn_outside", "has_gas_outside"]],
                  "rule_name", "violating_rows")
    prow = _stack(p, [(n, F.col(n)) for n in ["price_infinite", "price_negative"]],
                  "rule_name", "violating_rows")
    return crow.unionByName(prow)


def log_domain_check(customers: DataFrame,
                     columns: Sequence[str] = ("cons_12m", "cons_last_month")) -> DataFrame:
    """Minimum, negative and null counts of the columns that feed a logarithm."""
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"{c}__min"), F.count_if(F.col(c) < 0).alias(f"{c}__neg"),
                 F.count_if(F.col(c).isNull()).alias(f"{c}__null")]
    row = customers.agg(*aggs)
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"),
                             F.col(f"{c}__min").cast("double").alias("min_value"),
                             F.col(f"{c}__neg").cast("long").alias("negative_count"),
                             F.col(f"{c}__null").cast("long").alias("null_count")) for c in columns])
    return (row.select(F.explode(arr).alias("r")).select("r.*")
            .withColumn("passed", F.col("negative_count") == 0))


def leakage_audit(customers: DataFrame, prices: DataFrame,
                  tf: spec.Timeframe = spec.DEFAULT_TIMEFRAME) -> DataFrame:
    """Per date column: observed range and the rows dated after R (on or after R for prices)."""
    r = date_lit(tf.reference)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in spec.CLIENT_DATE_COLUMNS:
        aggs += [F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max"),
                 F.count_if(F.col(c) > r).alias(f"{c}__after")]
    crow = customers.agg(*aggs)
    prow = prices.agg(F.count(F.lit(1)).alias("_n"), F.min("price_date").alias("price_date__min"),
                      F.max("price_date").alias("price_date__max"),
                      F.count_if(F.col("price_date") >= r).alias("price_date__after"))

    def rows(df, names):
        arr = F.array(*[F.struct(
            F.lit(c).alias("date_column"), F.col(f"{c}__min").alias("min_date"),
            F.col(f"{c}__max").alias("max_date"),
            F.col(f"{c}__after").cast("long").alias("after_count"),
            F.when(F.col("_n") == 0, F.lit(0.0))
            .otherwise(F.col(f"{c}__after") / F.col("_n")).alias("after_share")) for c in names])
        return df.select(F.explode(arr).alias("r")).select("r.*")

    return rows(crow, spec.CLIENT_DATE_COLUMNS).unionByName(rows(prow, ["price_date"]))


def key_overlap(client_raw: DataFrame, price_raw: DataFrame) -> DataFrame:
    """Distinct ids in each table, in one only, and in both (exact text)."""
    c = client_raw.select(spec.ID).distinct().withColumn("_c", F.lit(True))
    p = price_raw.select(spec.ID).distinct().withColumn("_p", F.lit(True))
    j = c.join(p, spec.ID, "full")
    row = j.agg(F.count_if(F.col("_c")).alias("client_ids"),
                F.count_if(F.col("_p")).alias("price_ids"),
                F.count_if(F.col("_c") & F.col("_p").isNull()).alias("client_only"),
                F.count_if(F.col("_p") & F.col("_c").isNull()).alias("price_only"),
                F.count_if(F.col("_c") & F.col("_p")).alias("both"))
    return _stack(row, [(n, F.col(n)) for n in
                        ["client_ids", "price_ids", "client_only", "price_only", "both"]],
                  "measure", "customer_count")


def missing_history(customers: DataFrame, prices: DataFrame,
                    tf: spec.Timeframe = spec.DEFAULT_TIMEFRAME) -> DataFrame:
    """Customers with no price row before R."""
    usable = prices.filter(F.col("price_date") < date_lit(tf.reference)).select(spec.ID).distinct()
    return customers.join(usable, spec.ID, "left_anti").select(spec.ID, spec.LABEL)


PLACEHOLDER_TOKENS = ["", "missing", "na", "n/a", "none", "null", "unknown"]


def semantic_missing(raw: DataFrame) -> DataFrame:
    """Per column: real nulls (NaN counts as null) and, for text, placeholder texts too."""
    types = dict(raw.dtypes)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in raw.columns:
        isnull = F.col(c).isNull()
        if types[c] in ("double", "float"):
            isnull = isnull | F.isnan(c)
        aggs.append(F.count_if(isnull).alias(f"{c}__null"))
        if types[c] == "string":
            token = F.lower(trim_all(c))
            aggs.append(F.count_if(F.col(c).isNull() | token.isin(*PLACEHOLDER_TOKENS))
                        .alias(f"{c}__ph"))
        else:
            aggs.append(F.lit(0).alias(f"{c}__ph"))
    row = raw.agg(*aggs)

    def rate(x):
        return F.when(F.col("_n") == 0, F.lit(0.0)).otherwise(x / F.col("_n"))

    arr = F.array(*[F.struct(F.lit(c).alias("column_name"),
                             F.col(f"{c}__null").cast("long").alias("null_count"),
                             rate(F.col(f"{c}__null")).alias("null_rate"),
                             F.col(f"{c}__ph").cast("long").alias("placeholder_count"),
                             rate(F.col(f"{c}__ph")).alias("placeholder_rate"))
                    for c in raw.columns])
    return (row.select(F.explode(arr).alias("r")).select("r.*")
            .filter((F.col("null_count") > 0) | (F.col("placeholder_count") > 0)))


def near_equal_columns(df: DataFrame, a: str, b: str, threshold: float = 0.999) -> DataFrame:
    """Share of rows where a and b are both null or |a - b| <= 1e-8 + 1e-5 |b|."""
    close = ((F.col(a).isNull() & F.col(b).isNull())
             | (F.col(a).isNotNull() & F.col(b).isNotNull()
                & (F.abs(F.col(a) - F.col(b)) <= 1e-8 + 1e-5 * F.abs(F.col(b)))))
    n = F.count(F.lit(1))
    share = F.when(n == 0, F.lit(0.0)).otherwise(F.count_if(close) / n)
    return df.agg(n.cast("long").alias("train_rows"), share.alias("close_share")) \
        .withColumn("redundant", F.col("close_share") >= threshold)


def duplicate_columns(df: DataFrame, columns: Sequence[str], key: str = spec.ID) -> DataFrame:
    """Columns that exactly repeat an earlier column of the same type, nulls included.

    One aggregate fingerprints every column (xor of a hash of key, value and null
    position), a second one confirms the candidate pairs with a null-safe equality
    over all rows. Only the per-column fingerprints reach the driver.
    """
    spark = df.sparkSession
    types = dict(df.dtypes)
    cols = list(columns)
    fp = df.agg(*[F.bit_xor(F.xxhash64(F.col(key), F.col(c), F.col(c).isNull())).alias(c)
                  for c in cols]).first()
    candidates = []
    for i, c in enumerate(cols):
        for prior in cols[:i]:
            if types[prior] == types[c] and fp[prior] == fp[c]:
                candidates.append((c, prior))
    schema = "column_name string, duplicate_of string"
    if not candidates:
        return spark.createDataFrame([], schema)
    confirm = df.agg(*[F.bool_and(F.col(c).eqNullSafe(F.col(p))).alias(f"{c}__{p}")
                       for c, p in candidates]).first()
    found: dict[str, str] = {}
    for c, p in candidates:
        if confirm[f"{c}__{p}"] is not False and c not in found:
            found[c] = p
    return spark.createDataFrame(sorted(found.items(), key=lambda kv: cols.index(kv[0])), schema)


def validate_prediction_store(scores: DataFrame, model: str = "model", key: str = spec.ID,
                              score: str = "oof_proba", label: str = "y_true") -> DataFrame:
    """Per model: row count, repeated ids, scores outside [0, 1], and whether both classes occur."""
    s = F.col(score)
    out = scores.groupBy(model).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count(F.lit(1)) - F.count_distinct(key)).alias("duplicate_ids"),
        F.count_if(s.isNull() | F.isnan(s) | (s < 0) | (s > 1)).alias("out_of_range"),
        ((F.count_if(F.col(label) == 0) > 0) & (F.count_if(F.col(label) == 1) > 0))
        .alias("both_classes"))
    return out.select(model, F.col("rows").cast("long"), F.col("duplicate_ids").cast("long"),
                      F.col("out_of_range").cast("long"), "both_classes",
                      ((F.col("duplicate_ids") == 0) & (F.col("out_of_range") == 0)
                       & F.col("both_classes")).alias("valid"))


def base_model(scores: DataFrame, order: Sequence[str] = tuple(spec.MODEL_ORDER),
               model: str = "model") -> str | None:
    """The first model of ``order`` present in the store (a tiny aggregate)."""
    present = {r[0] for r in scores.select(model).distinct().collect()}
    for m in order:
        if m in present:
            return m
    return sorted(present)[0] if present else None


def same_population(scores: DataFrame, model: str = "model", key: str = spec.ID,
                    label: str = "y_true") -> DataFrame:
    """Multiset differences of (id, label) rows between every model and the base model."""
    base = base_model(scores, model=model)
    counts = scores.groupBy(model, key, label).agg(F.count(F.lit(1)).alias("_c"))
    totals = counts.groupBy(model).agg(F.sum("_c").alias("_total"))
    if base is None:
        return scores.sparkSession.createDataFrame(
            [], "model string, missing_rows bigint, extra_rows bigint, same boolean")
    base_counts = counts.filter(F.col(model) == base).select(key, label, F.col("_c").alias("_bc"))
    matched = (counts.join(base_counts, [key, label], "inner")
               .groupBy(model).agg(F.sum(F.least("_c", "_bc")).alias("_matched")))
    # totals holds one row per model, so this window is tiny.
    out = totals.join(matched, model, "left").withColumn(
        "_bt", F.max(F.when(F.col(model) == base, F.col("_total"))).over(Window.partitionBy()))
    missing = (F.col("_bt") - F.coalesce(F.col("_matched"), F.lit(0))).cast("long")
    extra = (F.col("_total") - F.coalesce(F.col("_matched"), F.lit(0))).cast("long")
    return out.select(F.col(model).alias("model"), missing.alias("missing_rows"),
                      extra.alias("extra_rows"), ((missing == 0) & (extra == 0)).alias("same"))


def split_integrity(table: DataFrame, expected_ids: DataFrame, numeric: Sequence[str] = (),
                    key: str = spec.ID, split: str = spec.SPLIT) -> DataFrame:
    """One-row report on a table split into train and test.

    Counts rows per split, rows whose split is neither train nor test, surplus rows
    per id, ids found in both splits, expected ids the table lost, ids it holds
    that were not expected, and infinite cells over ``numeric``. ``valid`` is true
    when every count of a fault is zero and the table is not empty.

    The table is first reduced to one row per id with a partially aggregated
    ``groupBy`` (a hot id costs one row after the map side), then a single full
    join against the expected ids settles lost and surplus ids.
    """
    s = F.col(split)
    inf_cells = [F.count_if(F.col(c).isin(float("inf"), float("-inf"))) for c in numeric]
    per_id = table.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(s == "train").alias("_train"),
        F.count_if(s == "test").alias("_test"),
        F.count_if(s.isNull() | ~s.isin("train", "test")).alias("_bad"),
        (sum(inf_cells[1:], inf_cells[0]) if inf_cells else F.lit(0)).alias("_inf"))
    expected = expected_ids.select(key).distinct().withColumn("_expected", F.lit(True))
    j = per_id.join(expected, key, "full")
    report = j.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("_train"), F.lit(0)).cast("long").alias("train_rows"),
        F.coalesce(F.sum("_test"), F.lit(0)).cast("long").alias("test_rows"),
        F.coalesce(F.sum("_bad"), F.lit(0)).cast("long").alias("bad_split_rows"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicate_rows"),
        F.count_if((F.col("_train") > 0) & (F.col("_test") > 0)).cast("long")
        .alias("ids_in_both_splits"),
        F.count_if(F.col("_n").isNull()).cast("long").alias("missing_ids"),
        F.count_if(F.col("_expected").isNull()).cast("long").alias("unexpected_ids"),
        F.coalesce(F.sum("_inf"), F.lit(0)).cast("long").alias("infinite_cells"))
    faults = ["bad_split_rows", "duplicate_rows", "ids_in_both_splits", "missing_ids",
              "unexpected_ids", "infinite_cells"]
    ok = F.col("rows") > 0
    for c in faults:
        ok = ok & (F.col(c) == 0)
    return report.withColumn("valid", ok)


def stage_reconciliation(before: DataFrame, after: DataFrame, key: str = spec.ID,
                         label: str = spec.LABEL) -> DataFrame:
    """Ids that both stages share, that one lost or added, and whose label changed; ``consistent`` if none did."""
    b = before.select(key, F.col(label).alias("_lb"), F.lit(True).alias("_b"))
    a = after.select(key, F.col(label).alias("_la"), F.lit(True).alias("_a"))
    j = b.join(a, key, "full")
    out = j.agg(F.count_if(F.col("_b")).cast("long").alias("before_rows"),
                F.count_if(F.col("_a")).cast("long").alias("after_rows"),
                F.count_if(F.col("_a") & F.col("_b")).cast("long").alias("matched_ids"),
                F.count_if(F.col("_a").isNull()).cast("long").alias("missing_ids"),
                F.count_if(F.col("_b").isNull()).cast("long").alias("extra_ids"),
                F.count_if(F.col("_a") & F.col("_b") & ~F.col("_la").eqNullSafe(F.col("_lb")))
                .cast("long").alias("label_mismatches"))
    return out.withColumn("consistent", (F.col("missing_ids") == 0) & (F.col("extra_ids") == 0)
                          & (F.col("label_mismatches") == 0))


def training_contract(train: DataFrame, features: Sequence[str],
                      banned: Sequence[str] = (),
                      required: Sequence[str] = tuple(spec.CATEGORICAL_FEATURES),
                      key: str = spec.ID, label: str = spec.LABEL) -> DataFrame:
    """Every violation of the training input contract, as one row, instead of an
    exception on the first.

    Checks: the input is not empty, ids are unique and present, the label is 0 or 1
    with both classes present, the feature columns (all columns but id, label and
    split) are exactly ``features``, none is in the caller's ``banned``, and every ``required``
    feature is there. The schema part is decided from column names alone; the data
    part is one aggregate over the table.
    """
    present = [c for c in train.columns if c not in (key, label, spec.SPLIT)]
    missing = [c for c in features if c not in present]
    extra = [c for c in present if c not in features]
    banned_found = [c for c in present if c in banned]
    missing_required = [c for c in required if c not in present]
    y = F.col(label).cast("double")
    stats = train.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        (F.count(key) - F.count_distinct(key)).cast("long").alias("duplicate_ids"),
        F.count_if(F.col(key).isNull()).cast("long").alias("null_ids"),
        F.count_if(y.isNull() | ~y.isin(0.0, 1.0)).cast("long").alias("bad_labels"),
        F.count_if(y == 1.0).cast("long").alias("positives"),
        F.count_if(y == 0.0).cast("long").alias("negatives"))
    out = stats.select("*", *[_names(v).alias(n) for n, v in (
        ("missing_features", missing), ("extra_features", extra),
        ("banned_features", banned_found), ("missing_required", missing_required))])
    ok = ((F.col("rows") > 0) & (F.col("duplicate_ids") == 0) & (F.col("null_ids") == 0)
          & (F.col("bad_labels") == 0) & (F.col("positives") > 0) & (F.col("negatives") > 0)
          & (F.size("missing_features") == 0) & (F.size("extra_features") == 0)
          & (F.size("banned_features") == 0) & (F.size("missing_required") == 0))
    return out.withColumn("valid", ok)


def _names(values: Sequence[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")
