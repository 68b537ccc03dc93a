"""Customer-level model features as of the reference date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio import spec
from retentio.functions.columns import (blank_to_null, date_lit, day_count, in_half_open,
                                        nullable_flag, safe_ratio)


def consumption_log_change(last_month: str = "cons_last_month", year: str = "cons_12m"):
    """ln(1 + last month) - ln(1 + yearly / 12); null when an input is null or negative."""
    lm, yr = F.col(last_month), F.col(year)
    return F.when((lm >= 0) & (yr >= 0), F.log1p(lm) - F.log1p(yr / 12.0))


def forecast_gap(forecast: str, last: str):
    """(forecast - last) / |last|; null on a null input or a zero divisor."""
    return safe_ratio(F.col(forecast) - F.col(last), F.abs(F.col(last)))


def baseline_columns(tf: spec.Timeframe = spec.DEFAULT_TIMEFRAME) -> list:
    """The 25 baseline feature expressions over a customer row joined to its price features."""
    out = []
    for name in spec.RAW_FEATURES:
        if name in spec.CATEGORICAL_FEATURES:
            out.append(blank_to_null(name).alias(name))
        else:
            out.append(F.col(name))
    out += [
        nullable_flag(in_half_open("date_end", tf.reference, tf.horizon_end), "date_end")
        .alias("contract_end_within_3m"),
        consumption_log_change().alias("recent_consumption_change_log"),
        F.col("off_peak_energy_recent_change_rate"),
        F.col("off_peak_power_recent_change_rate"),
        forecast_gap("forecast_price_energy_off_peak", "last_off_peak_var")
        .alias("forecast_off_peak_energy_change"),
        forecast_gap("forecast_price_pow_off_peak", "last_off_peak_fix")
        .alias("forecast_off_peak_power_change"),
    ]
    return out


def contract_date_columns(tf: spec.Timeframe = spec.DEFAULT_TIMEFRAME) -> list:
    """The 12 contract-date features: signed day counts, date-position flags and the age ratio."""
    r = date_lit(tf.reference)
    tenure = day_count(r, "date_activ")
    total = day_count("date_end", "date_activ")
    return [
        tenure.alias("contract_tenure_days"),
        total.alias("total_contract_days"),
        day_count("date_end", r).alias("days_until_contract_end"),
        day_count("date_renewal", r).alias("days_until_renewal"),
        day_count(r, "date_modif_prod").alias("days_since_product_modification"),
        day_count("date_end", "date_renewal").alias("renewal_end_gap_days"),
        nullable_flag(in_half_open("date_modif_prod", tf.lookback_start, tf.reference),
                      "date_modif_prod").alias("modified_within_3m"),
        nullable_flag(in_half_open("date_renewal", tf.reference, tf.horizon_end),
                      "date_renewal").alias("renewal_within_3m"),
        safe_ratio(tenure, total).alias("contract_age_ratio"),
        nullable_flag(F.col("date_end") < r, "date_end").alias("contract_end_before_reference"),
        nullable_flag(F.col("date_renewal") < r, "date_renewal").alias("renewal_before_reference"),
        nullable_flag(F.col("date_modif_prod") >= r, "date_modif_prod")
        .alias("modification_after_reference"),
    ]


def exposure_ratios(customers: DataFrame) -> DataFrame:
    """Margin per unit of consumption, consumption per unit of power, and gas share."""
    return customers.select(
        "id",
        safe_ratio("net_margin", "cons_12m").alias("margin_per_consumption"),
        safe_ratio("cons_12m", "pow_max").alias("consumption_per_power"),
        safe_ratio("cons_gas_12m", F.col("cons_12m") + F.col("cons_gas_12m")).alias("gas_share"))
