"""Point-in-time price history operators.

Everything here only looks at rows dated strictly before the reference date, so
later rows can never leak into a feature. Aggregates are per customer id and
partial (map-side combined), which keeps a customer with many repeated rows from
concentrating in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio import spec
from retentio.functions.columns import date_lit, safe_ratio
from retentio.operators.ordering import exact_quantiles


def before_reference(prices: DataFrame, tf: spec.Timeframe = spec.DEFAULT_TIMEFRAME) -> DataFrame:
    return prices.filter(F.col("price_date") < date_lit(tf.reference))


def point_in_time_filter(prices: DataFrame,
                         tf: spec.Timeframe = spec.DEFAULT_TIMEFRAME) -> DataFrame:
    """Rows strictly before R, tagged 'recent' (the look-back window) or 'previous'."""
    return before_reference(prices, tf).withColumn(
        "period", F.when(F.col("price_date") >= date_lit(tf.lookback_start), F.lit("recent"))
        .otherwise(F.lit("previous")))


def _recent_change(price: str, tf: spec.Timeframe):
    recent = F.col("price_date") >= date_lit(tf.lookback_start)
    recent_mean = F.avg(F.when(recent, F.col(price)))
    previous_mean = F.avg(F.when(~recent, F.col(price)))
    return safe_ratio(recent_mean - previous_mean, F.abs(previous_mean))


def _last_observed(price: str):
    """Latest non-null value: the date is masked where the value is null."""
    return F.max_by(F.col(price), F.when(F.col(price).isNotNull(), F.col("price_date")))


def customer_price_features(prices: DataFrame,
                            tf: spec.Timeframe = spec.DEFAULT_TIMEFRAME) -> DataFrame:
    """Per id with history before R: recent change rates and last observed off-peak prices.

    ``prices`` must hold at most one row per (id, price_date), as ingestion gives.
    """
    return (before_reference(prices, tf).groupBy("id").agg(
        _recent_change("price_off_peak_var", tf).alias("off_peak_energy_recent_change_rate"),
        _recent_change("price_off_peak_fix", tf).alias("off_peak_power_recent_change_rate"),
        _last_observed("price_off_peak_var").alias("last_off_peak_var"),
        _last_observed("price_off_peak_fix").alias("last_off_peak_fix")))


def price_trend_features(prices: DataFrame, price: str = "price_off_peak_var",
                         tf: spec.Timeframe = spec.DEFAULT_TIMEFRAME,
                         origin_year: int = 2015) -> DataFrame:
    """Per id: observed months, first and last value, change, spread, slope, months with changes.

    The slope is the least-squares slope of the value on the month index (months
    since January of ``origin_year``). The change count compares each observed row
    with the previous observed row; the window is per id over at most one row per
    month, so its size is bounded by the calendar, not by the data.
    """
    rows = before_reference(prices, tf).filter(F.col(price).isNotNull())
    month_index = ((F.year("price_date") - origin_year) * 12 + F.month("price_date") - 1)
    w = Window.partitionBy("id").orderBy("price_date")
    marked = rows.select(
        "id", "price_date", F.col(price).alias("_v"), month_index.cast("double").alias("_t"),
        (F.lag(F.col(price)).over(w).isNotNull()
         & (F.lag(F.col(price)).over(w) != F.col(price))).cast("int").alias("_changed"))
    first_value = F.min_by("_v", "price_date")
    last_value = F.max_by("_v", "price_date")
    return marked.groupBy("id").agg(
        F.count(F.lit(1)).cast("int").alias("observed_months"),
        first_value.alias("first_value"),
        last_value.alias("last_value"),
        (last_value - first_value).alias("last_minus_first"),
        safe_ratio(last_value - first_value, F.abs(first_value)).alias("change_rate"),
        F.stddev_samp("_v").alias("std"),
        F.regr_slope("_v", "_t").alias("slope"),
        F.sum("_changed").cast("int").alias("change_months"))


def history_completeness(prices: DataFrame, customers: DataFrame) -> DataFrame:
    """Distribution of the number of distinct observed months per customer."""
    per_id = (prices.join(customers.select("id"), "id", "left_semi")
              .groupBy("id").agg(F.count_distinct("price_date").cast("int").alias("months")))
    dist = per_id.groupBy("months").agg(F.count(F.lit(1)).alias("customer_count"))
    w = Window.partitionBy()
    return dist.select("months", "customer_count",
                       (F.col("customer_count") / F.sum("customer_count").over(w))
                       .alias("customer_share"))


def _long_prices(rows: DataFrame, keys: list[str], prices: list[str]) -> DataFrame:
    return rows.unpivot(keys, prices, "price_name", "value")


def monthly_median_prices(prices: DataFrame, customers: DataFrame,
                          tf: spec.Timeframe = spec.DEFAULT_TIMEFRAME) -> DataFrame:
    """Exact median of each of the six prices per month over customers' history before R."""
    rows = before_reference(prices, tf).join(customers.select("id"), "id", "left_semi")
    months = rows.select("price_date").distinct()
    med = exact_quantiles(_long_prices(rows, ["price_date"], spec.PRICE_COLUMNS),
                          ["price_date", "price_name"], "value", {"median": 0.5})
    wide = med.groupBy("price_date").pivot("price_name", spec.PRICE_COLUMNS).agg(F.first("median"))
    return (months.join(wide, "price_date", "left")
            .select("price_date", *[F.col(p).cast("double").alias(p) for p in spec.PRICE_COLUMNS]))


def channel_monthly_prices(prices: DataFrame, customers: DataFrame,
                           tf: spec.Timeframe = spec.DEFAULT_TIMEFRAME) -> DataFrame:
    """Median off-peak energy and power prices per sales channel and month.

    A null or white-space-only channel is reported as 'MISSING'.
    """
    channel = F.when(F.col("channel_sales").isNull()
                     | F.col("channel_sales").rlike(r"(?U)^\s*$"), F.lit("MISSING")) \
        .otherwise(F.col("channel_sales"))
    rows = (before_reference(prices, tf)
            .join(customers.select("id", channel.alias("channel")), "id", "inner"))
    counts = rows.groupBy("channel", "price_date").agg(
        F.count_distinct("id").alias("customers"))
    price_cols = ["price_off_peak_var", "price_off_peak_fix"]
    med = exact_quantiles(_long_prices(rows, ["channel", "price_date"], price_cols),
                          ["channel", "price_date", "price_name"], "value", {"median": 0.5})
    wide = (med.groupBy("channel", "price_date").pivot("price_name", price_cols)
            .agg(F.first("median")))
    return counts.join(wide, ["channel", "price_date"], "left").select(
        "channel", "price_date", "customers",
        F.col("price_off_peak_var").cast("double").alias("median_off_peak_var"),
        F.col("price_off_peak_fix").cast("double").alias("median_off_peak_fix"))
