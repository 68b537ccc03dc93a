"""Distributed ranks, running sums and exact quantiles.

A window that is partitioned only by a model name or a class label puts nearly all
rows of the table into one task. The helpers here avoid that:

* rows are cut into order-preserving buckets (approximate-quantile edges of the
  ordering value, computed once per group);
* each bucket is totalled, and the bucket offsets are running sums over a table of
  at most ``groups x buckets`` rows;
* the real window runs inside ``(group, bucket)`` and adds the offset.

Equal ordering values always share a bucket, so the edges only affect balance and
never results. A group gets as many edges as its share of the rows calls for, so there
are no more edges than groups and buckets together, and a row finds its bucket by binary
search. Nothing is broadcast by force: where there are too many groups for that, the
offsets are joined on the keys by which the window deals out the rows anyway.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentio.session import default_buckets

_B = "_bucket"


def _order_exprs(order: Sequence[str], descending: bool) -> list[Column]:
    return [F.col(c).desc() if descending else F.col(c).asc() for c in order]


def _edges_below(edges: Column, value: Column, most: int) -> Column:
    """How many of up to ``most`` ascending ``edges`` are below ``value``, by halving steps."""
    steps = [1 << k for k in reversed(range(most.bit_length()))]
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(
        F.get(edges, at + step - 1) < value, at + step).otherwise(at))


def _with_range_buckets(df: DataFrame, groups: Sequence[str], value: str, buckets: int) -> DataFrame:
    """Adds ``_bucket``: the number of the group's approximate-quantile edges below the value."""
    if buckets <= 1:
        return df.withColumn(_B, F.lit(0))
    probs = [i / buckets for i in range(1, buckets)]
    key = list(groups) if groups else ["_all"]
    base = df if groups else df.withColumn("_all", F.lit(0))
    v = F.col(value).cast("double")
    found = base.groupBy(*key).agg(F.percentile_approx(v, probs, 10000).alias("_edges"), F.count(F.lit(1)).alias("_rows"))
    # One row per group; every so many of its edges are kept that its buckets hold a bucket's share of all rows.
    share = F.greatest(F.lit(1), F.ceil(F.col("_rows") * buckets / F.sum("_rows").over(Window.partitionBy()))).cast("int")
    edges = found.withColumn("_kept", share).select(*key, F.when(F.col("_kept") > 1, F.transform(
        F.sequence(F.lit(1), F.col("_kept") - 1),
        lambda i: F.get("_edges", F.floor(i * buckets / F.col("_kept")).cast("int") - 1))).alias("_edges"))
    out = (base.join(edges, key, "left")
           .withColumn(_B, F.coalesce(_edges_below(F.col("_edges"), v, buckets), F.lit(0)))
           .drop("_edges"))
    return out if groups else out.drop("_all")


def running_sums(df: DataFrame, groups: Sequence[str], order: Sequence[str],
                 sums: Sequence[str], *, descending: bool = False,
                 buckets: int | None = None, prefix: str = "cum_") -> DataFrame:
    """Adds inclusive running sums ``cum_<col>`` of ``sums`` within ``groups``.

    Rows are taken in the order of ``order`` (all ascending, or all descending);
    the first order column must be numeric and is used for bucketing. The order
    should be total within a group for a deterministic result: callers aggregate
    equal values first, which also collapses any hot value into a single row.
    """
    if buckets is None:
        buckets = default_buckets(df.sparkSession)
    cols = df.columns
    bucketed = _with_range_buckets(df, groups, order[0], buckets)
    totals = bucketed.groupBy(*groups, _B).agg(*[F.sum(s).alias(f"_t_{s}") for s in sums])
    wb = (Window.partitionBy(*groups)
          .orderBy(F.col(_B).desc() if descending else F.col(_B).asc())
          .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*groups, _B, *[
        F.coalesce(F.sum(f"_t_{s}").over(wb), F.lit(0)).alias(f"_o_{s}") for s in sums])
    w = (Window.partitionBy(*groups, _B).orderBy(*_order_exprs(order, descending))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = bucketed.join(offsets, [*groups, _B], "inner")
    return joined.select(*cols, *[
        (F.sum(s).over(w) + F.col(f"_o_{s}")).alias(f"{prefix}{s}") for s in sums])


def with_counts_below(rows: DataFrame, counts: DataFrame, groups: Sequence[str], value: str, count: str | Sequence[str], *,
                      spread: str, buckets: int | None = None) -> DataFrame:
    """Adds to ``rows`` the sums of ``count`` over those ``counts`` of the group that are
    ``at_or_below`` the row's value, and that are ``equal`` to it.

    ``counts`` has one row per group and value. Both tables go through one sorted pass, so
    nothing is joined on a value. A bucket that a common value fills is cut into parts by the
    hash of ``spread``, a column that tells its rows apart; each part gets a copy of the few
    counts that such a bucket holds. Both sums are null where the value is. For a list of
    counts, there are two such columns for each, named ``at_or_below_<count>`` and ``equal_<count>``.
    """
    if buckets is None:
        buckets = default_buckets(rows.sparkSession)
    names = [count] if isinstance(count, str) else list(count)
    marks = [f"_m{k}" for k in range(len(names))]
    v = (F.col(value).cast("double") + F.lit(0.0)).alias("_v")  # turns -0.0 into 0.0
    both = rows.select(*groups, v, F.struct(*rows.columns).alias("_row")).unionByName(
        counts.select(*groups, v, *(F.col(c).alias(m) for c, m in zip(names, marks))), allowMissingColumns=True)
    bucketed = _with_range_buckets(both, groups, "_v", buckets)
    sizes = bucketed.groupBy(*groups, _B).agg(F.count("_row").alias("_rows"), *(F.sum(m).alias(f"_t{m}") for m in marks))
    earlier = Window.partitionBy(*groups).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket. It gets as many parts as its rows would fill buckets of the mean size.
    sizes = sizes.select(*groups, _B, *(F.coalesce(F.sum(f"_t{m}").over(earlier), F.lit(0)).alias(f"_before{m}") for m in marks), F.greatest(
        F.lit(1), F.ceil(F.col("_rows") * buckets / F.sum("_rows").over(Window.partitionBy()))).cast("int").alias("_parts"))
    own = F.array(F.pmod(F.xxhash64(f"_row.{spread}"), F.col("_parts")).cast("int"))
    parts = F.when(F.col("_row").isNotNull(), own).otherwise(F.sequence(F.lit(0), F.col("_parts") - 1))
    w = Window.partitionBy(*groups, _B, "_part").orderBy("_v")
    last = F.last(F.when(F.col(marks[0]).isNotNull(), F.struct("_v", *marks)), ignorenulls=True).over(w)
    known = F.col("_v").isNotNull()
    ends = [""] if isinstance(count, str) else [f"_{name}" for name in names]
    sums = [column for m, end in zip(marks, ends) for column in (
        F.when(known, F.col(f"_sum{m}")).alias(f"at_or_below{end}"),
        F.when(known, F.when(F.col("_last._v") == F.col("_v"), F.col(f"_last.{m}")).otherwise(0)).alias(f"equal{end}"))]
    return (bucketed.join(sizes, [*groups, _B]).withColumn("_part", F.explode(parts))
            .select("_row", "_v", *((F.col(f"_before{m}") + F.coalesce(F.sum(m).over(w), F.lit(0))).alias(f"_sum{m}") for m in marks), last.alias("_last"))
            .where(F.col("_row").isNotNull())
            .select("_row.*", *sums))


def _with_text_ranges(df: DataFrame, text: str, ranges: int, name: str) -> DataFrame:
    """Adds the number of the range that ``text`` falls into; ranges hold about equally many rows.

    Their edges come from a bounded sample, the texts with the smallest hashes, so any
    common beginning of the texts does no harm. Edges only affect balance, never results.
    """
    if ranges <= 1:
        return df.withColumn(name, F.lit(0))
    sample = df.select(text).where(F.col(text).isNotNull()).orderBy(F.xxhash64(text)).limit(32 * ranges)
    edges = sample.agg(F.sort_array(F.collect_list(text)).alias("_t")).select(F.transform(
        F.sequence(F.lit(1), F.lit(ranges - 1)), lambda i: F.get("_t", F.floor(i * F.size("_t") / ranges).cast("int"))))
    return df.withColumn("_edges", edges.scalar()).withColumn(
        name, F.coalesce(_edges_below(F.col("_edges"), F.col(text), ranges), F.lit(0))).drop("_edges")


def row_positions(df: DataFrame, groups: Sequence[str], value: str, tiebreak: str, *,
                  descending: bool = False, buckets: int | None = None, name: str = "position") -> DataFrame:
    """Adds the 1-based position of each row within ``groups``, ordered by ``value``
    (ascending or descending) and then by ``tiebreak`` ascending.

    Positions are built in three levels so that no single value, however common,
    is handled by one task: distinct values get start offsets from
    :func:`running_sums`; inside a value, rows are split by ranges of the tie-break
    text; the final ``row_number`` runs per (group, value, range). ``value`` must not
    be null.
    """
    cols = df.columns
    if buckets is None:
        buckets = default_buckets(df.sparkSession)
    counts = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_m"))
    starts = running_sums(counts, groups, [value], ["_m"], descending=descending,
                          buckets=buckets).select(
        *groups, value, (F.col("cum__m") - F.col("_m")).alias("_before_value"))
    ranged = _with_text_ranges(df, tiebreak, buckets, "_range")
    sizes = ranged.groupBy(*groups, value, "_range").agg(F.count(F.lit(1)).alias("_rm"))
    earlier = (Window.partitionBy(*groups, value).orderBy("_range")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (sizes.select(*groups, value, "_range",
                            F.coalesce(F.sum("_rm").over(earlier), F.lit(0)).alias("_before_range"))
               .join(starts, [*groups, value], "inner"))
    w = Window.partitionBy(*groups, value, "_range").orderBy(F.col(tiebreak).asc())
    return (ranged.join(offsets, [*groups, value, "_range"], "inner")
            .select(*cols, (F.col("_before_value") + F.col("_before_range")
                            + F.row_number().over(w)).cast("long").alias(name)))


def exact_quantiles(df: DataFrame, groups: Sequence[str], value: str,
                    probs: Mapping[str, float], *, buckets: int | None = None) -> DataFrame:
    """Exact linearly interpolated quantiles of the non-null ``value`` per group.

    The quantile q sits at position ``q * (n - 1)`` (from 0) of the sorted values,
    interpolated between its two neighbours. Values are counted per distinct value
    and ranked with :func:`running_sums`, so the work is spread over the cluster
    instead of keeping every value of a group in one aggregation buffer.
    Returns one row per group that has values, with one column per name in ``probs``.
    """
    if not groups:
        return exact_quantiles(df.withColumn("_all", F.lit(0)), ["_all"], value, probs,
                               buckets=buckets).drop("_all")
    v = F.col(value).cast("double")
    counts = (df.filter(F.col(value).isNotNull()).select(*groups, v.alias("_v"))
              .groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_m")))
    totals = counts.groupBy(*groups).agg(F.sum("_m").alias("_n"))
    cum = running_sums(counts, groups, ["_v"], ["_m"], buckets=buckets)
    spec = F.array(*[F.struct(F.lit(k).alias("qn"), F.lit(float(q)).alias("q"))
                     for k, q in probs.items()])
    joined = cum.join(totals, list(groups), "inner")
    x = (joined.select(*groups, "_v", "_m", "cum__m", "_n", F.explode(spec).alias("qq"))
         .withColumn("_pos", F.col("qq.q") * (F.col("_n") - 1))
         .withColumn("_lo", F.floor("_pos"))
         .withColumn("_hi", F.ceil("_pos"))
         .withColumn("_start", F.col("cum__m") - F.col("_m")))
    in_lo = (F.col("_start") <= F.col("_lo")) & (F.col("_lo") < F.col("cum__m"))
    in_hi = (F.col("_start") <= F.col("_hi")) & (F.col("_hi") < F.col("cum__m"))
    picked = (x.filter(in_lo | in_hi)
              .groupBy(*groups, F.col("qq.qn").alias("qn"))
              .agg(F.max(F.when(in_lo, F.col("_v"))).alias("_vlo"),
                   F.max(F.when(in_hi, F.col("_v"))).alias("_vhi"),
                   F.max(F.col("_pos") - F.col("_lo")).alias("_frac")))
    qv = (F.when(F.col("_vhi") == F.col("_vlo"), F.col("_vlo"))
          .otherwise(F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac")))
    names = list(probs.keys())
    pivoted = (picked.withColumn("_qv", qv).groupBy(*groups).pivot("qn", names)
               .agg(F.first("_qv")))
    return pivoted.select(*groups, *[F.col(n).cast("double").alias(n) for n in names])
