"""Scalar column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_lit(day: dt.date) -> Column:
    return F.lit(day).cast("date")


def finite_or_null(c: str | Column) -> Column:
    """NaN and +/- infinity become null; other values pass unchanged."""
    c = col(c)
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(_INF)), F.lit(None).cast("double")).otherwise(c)


def strict_date(c: str | Column) -> Column:
    """A text that is a valid calendar date written yyyy-MM-dd becomes that date, anything else null."""
    c = col(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(c, "yyyy-MM-dd")).cast("date")


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Quotient that is null on a null input, a zero divisor or a non-finite result."""
    return finite_or_null(F.try_divide(col(numerator).cast("double"), col(denominator).cast("double")))


def zero_safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Quotient that is 0 (not null) when the divisor is 0, as ranking metrics define it."""
    d = col(denominator).cast("double")
    return F.when(d == 0, F.lit(0.0)).otherwise(col(numerator).cast("double") / d)


def nullable_flag(condition: Column, source: str | Column) -> Column:
    """1.0 when the condition holds, 0.0 when not, null where the source is null."""
    return F.when(col(source).isNotNull(), condition.cast("double"))


def blank_to_null(c: str | Column) -> Column:
    """Empty or white-space-only text becomes null; every other text, 'MISSING' included, stays."""
    c = col(c)
    return F.when(~c.rlike(r"(?U)^\s*$"), c)


def is_blank_or_null(c: str | Column) -> Column:
    c = col(c)
    return c.isNull() | c.rlike(r"(?U)^\s*$")


def trim_all(c: str | Column) -> Column:
    """Removes leading and trailing white space of every kind, tabs included."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def gas_segment(c: str | Column) -> Column:
    """Reads a free-text gas flag: 'has gas', 'no gas' or 'other or unknown'."""
    token = F.lower(trim_all(c))
    return (F.when(token.isin("t", "true", "1"), F.lit("has gas"))
            .when(token.isin("f", "false", "0"), F.lit("no gas"))
            .otherwise(F.lit("other or unknown")))


def right_closed_band(c: str | Column, edges: Sequence[float]) -> Column:
    """Index of the band (lower, upper] that holds the value, bands numbered from 0.

    Bands are open-ended at both ends; a null value gives a null band.
    """
    c = col(c)
    expr = F.lit(len(edges))
    for i in reversed(range(len(edges))):
        expr = F.when(c <= F.lit(edges[i]), F.lit(i)).otherwise(expr)
    return F.when(c.isNotNull(), expr).cast("int")


def band_label(index: str | Column, labels: Sequence[str]) -> Column:
    expr = F.lit(None).cast("string")
    for i, label in enumerate(labels):
        expr = F.when(col(index) == i, F.lit(label)).otherwise(expr)
    return expr


def band_bounds(index: str | Column, edges: Sequence[float]) -> tuple[Column, Column]:
    """Lower and upper edge of a right-closed band, null for the infinite ends."""
    lower = F.lit(None).cast("double")
    upper = F.lit(None).cast("double")
    idx = col(index)
    for i, edge in enumerate(edges):
        upper = F.when(idx == i, F.lit(float(edge))).otherwise(upper)
        lower = F.when(idx == i + 1, F.lit(float(edge))).otherwise(lower)
    return lower, upper


def day_count(later: str | Column, earlier: str | Column) -> Column:
    """Signed days from ``earlier`` to ``later``; null when either is null."""
    return F.datediff(col(later), col(earlier)).cast("int")


def in_half_open(c: str | Column, start: dt.date | None, end: dt.date | None) -> Column:
    """start <= c < end as a boolean (either end may be open)."""
    c = col(c)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= date_lit(start))
    if end is not None:
        cond = cond & (c < date_lit(end))
    return cond
