"""Distributed ordered statistics: ranks, exact quantiles and running sums.

A plain ``Window.partitionBy(group).orderBy(value)`` sends a whole group to one
task, and an ungrouped ordered window sends the whole table there. When one
group holds a third of the data that task is the job. The helpers here cut the
order column into ranges first, by one list of limits that a random sample of all
rows gives. A range holds about as many rows as any other, so that no group has
more than that in one. Every range of a group is ranked in its own task, and the
totals of the ranges, which are few, give each its offset. The result is exact;
only the limits are approximate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.session import cut_lineage

# Number of ranges that the order column is cut into for ranking, and how many sampled rows choose each limit.
DEFAULT_RANGES = 64
SAMPLED_PER_RANGE = 100


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL matching NULL; the right side's key columns are dropped."""
    if not keys:
        return left.crossJoin(right) if how == "inner" else left.join(right, F.lit(True), how)
    renamed = right.select(*[_c(k).alias(f"__r_{k}") for k in keys],
                           *[_c(c) for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        part = _c(k).eqNullSafe(F.col(f"`__r_{k}`"))
        cond = part if cond is None else cond & part
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])


def _in_ranges(df: DataFrame, order: str, tiebreak: Sequence[str], descending: bool, ranges: int) -> DataFrame:
    """``df`` with the number of each row's range of ``order`` in ``__bucket``, ascending in the wanted order.

    Limits have the column's own type, so that any type that sorts can order rows. Ascending ranges also cut
    between rows that differ in ``tiebreak`` only. NULL goes after the last range.
    """
    key = _c(order)
    if tiebreak and not descending:
        # In a struct, NULL would come first.
        key = F.struct(*[part for i, c in enumerate([order, *tiebreak]) for part in (_c(c).isNull().alias(f"n{i}"), _c(c).alias(f"v{i}"))])
    known = df.where(_c(order).isNotNull()).select(key.alias("__k"))
    drawn = known.orderBy(F.rand(17)).limit(ranges * SAMPLED_PER_RANGE).agg(F.array_sort(F.collect_list("__k")).alias("__all"))
    every = F.greatest(F.size("__all") / F.lit(ranges), F.lit(1.0))
    limits = F.array_distinct(F.transform(F.sequence(F.lit(1), F.lit(ranges - 1)), lambda i: F.get("__all", F.floor(i * every).cast("int"))))
    # The limits are stored, because every use of a row must find it in the same range.
    limits = cut_lineage(drawn.select(F.filter(limits, lambda limit: limit.isNotNull()).alias("__limits")))
    passed = F.filter("__limits", (lambda limit: limit > key) if descending else (lambda limit: limit < key))
    bucket = F.when(_c(order).isNull(), F.lit(ranges)).otherwise(F.size(passed))
    return df.crossJoin(F.broadcast(limits)).withColumn("__bucket", bucket).drop("__limits")


def _in_order(order: str, descending: bool) -> Column:
    return _c(order).desc_nulls_last() if descending else _c(order).asc_nulls_last()


def rank_ranges(df: DataFrame, keys: Sequence[str], value: str, weight: str | None = None,
                tiebreak: Sequence[str] = (), descending: bool = False, ranges: int = DEFAULT_RANGES) -> DataFrame:
    """Add ``_before`` (weight of rows ordered before this one within its group) and
    ``_n`` (the group's total weight) to every row of ``df``.

    Rows are ordered by ``value`` (then ``tiebreak``), ascending unless
    ``descending``, with NULL values after all others. ``weight`` defaults to 1 per row.
    """
    keys = list(keys)
    w = _c(weight) if weight else F.lit(1).cast("long")
    bucketed = _in_ranges(df.withColumn("__w", w), value, tiebreak, descending, ranges)
    totals = bucketed.groupBy(*keys, "__bucket").agg(F.sum("__w").alias("__bw"))
    by_group = Window.partitionBy(*[_c(k) for k in keys]) if keys else Window.partitionBy(F.lit(0))
    totals = totals.withColumns({
        "__offset": F.coalesce(F.sum("__bw").over(by_group.orderBy("__bucket").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)),
        "_n": F.sum("__bw").over(by_group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
    }).drop("__bw")
    order = [_in_order(value, descending)] + [_c(t).asc_nulls_last() for t in tiebreak]
    in_range = Window.partitionBy(*[_c(k) for k in keys], F.col("__bucket")).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = null_safe_join(bucketed, totals, keys + ["__bucket"], "inner")
    return ranked.withColumn(
        "_before", F.col("__offset") + F.coalesce(F.sum("__w").over(in_range), F.lit(0))
    ).drop("__w", "__bucket", "__offset")


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                    names: Sequence[str] | None = None) -> DataFrame:
    """Exact quantiles per group by linear interpolation at position p(n - 1).

    Returns ``keys``, ``n`` (non-null count) and one column per probability.
    Groups with no non-null value are absent. No group is held in one task: the
    values are first reduced to (group, value, count) and then ranked in ranges.
    """
    # The count table is read by every ranking step; writing it once keeps the input's
    # own plan (joins, shuffles) from running again for each of them.
    return quantiles_from_counts(cut_lineage(value_counts(df, keys, value)), keys, probs, names)


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """(keys, ``__v``, ``__cnt``): how often each non-null value occurs per group, as a
    double. Every order statistic of a group can be read from this table, which is
    never larger than the input and usually far smaller."""
    return (df.where(_c(value).isNotNull()).groupBy(*[_c(k) for k in keys], _c(value).cast("double").alias("__v"))
            .agg(F.count(F.lit(1)).alias("__cnt")))


def quantiles_from_counts(vc: DataFrame, keys: Sequence[str], probs: Sequence[float],
                          names: Sequence[str] | None = None) -> DataFrame:
    """Exact quantiles per group from a ``value_counts`` table (see ``exact_quantiles``)."""
    keys = list(keys)
    names = list(names or [f"q{i}" for i in range(len(probs))])
    ranked = rank_ranges(vc, keys, "__v", weight="__cnt")
    aggs = [F.first("_n").alias("n")]
    lo_hi = {}
    for i, p in enumerate(probs):
        h = F.lit(float(p)) * (F.col("_n") - 1)
        k_lo = F.floor(h)
        k_hi = F.ceil(h)
        covers_lo = (F.col("_before") <= k_lo) & (k_lo < F.col("_before") + F.col("__cnt"))
        covers_hi = (F.col("_before") <= k_hi) & (k_hi < F.col("_before") + F.col("__cnt"))
        aggs += [F.max(F.when(covers_lo, F.col("__v"))).alias(f"__lo{i}"),
                 F.max(F.when(covers_hi, F.col("__v"))).alias(f"__hi{i}"),
                 F.first(h - k_lo).alias(f"__f{i}")]
        lo_hi[i] = (f"__lo{i}", f"__hi{i}", f"__f{i}")
    grouped = ranked.groupBy(*keys).agg(*aggs)
    out = [*[_c(k) for k in keys], F.col("n")]
    for i, name in enumerate(names):
        lo, hi, frac = lo_hi[i]
        out.append((F.col(lo) + F.col(frac) * (F.col(hi) - F.col(lo))).alias(name))
    return grouped.select(*out)


def running_totals(df: DataFrame, keys: Sequence[str], order: str, values: Sequence[str],
                   descending: bool = False, ranges: int = DEFAULT_RANGES) -> DataFrame:
    """Per group, cumulative sums of ``values`` in ``order`` (inclusive of the row),
    computed range by range so that no group or table lands in one task.

    ``order`` must be unique within a group (aggregate ties first); NULL sorts last.
    Adds ``cum_<value>`` for each value and ``_n`` (row count of the group).
    """
    keys = list(keys)
    bucketed = _in_ranges(df, order, (), descending, ranges)
    totals = bucketed.groupBy(*keys, "__bucket").agg(
        *[F.sum(_c(v)).alias(f"__t_{v}") for v in values], *[F.count(_c(v)).alias(f"__k_{v}") for v in values],
        F.count(F.lit(1)).alias("__tn"))
    by_group = Window.partitionBy(*[_c(k) for k in keys]) if keys else Window.partitionBy(F.lit(0))
    before = by_group.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        *[_c(k) for k in keys], "__bucket",
        *[F.coalesce(F.sum(f"__t_{v}").over(before), F.lit(0)).alias(f"__o_{v}") for v in values],
        *[F.coalesce(F.sum(f"__k_{v}").over(before), F.lit(0)).alias(f"__ok_{v}") for v in values],
        F.sum("__tn").over(by_group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_n"),
    )
    joined = null_safe_join(bucketed, totals, keys + ["__bucket"], "inner")
    upto = Window.partitionBy(*[_c(k) for k in keys], F.col("__bucket")).orderBy(_in_order(order, descending)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # As SQL's SUM: NULL while every value so far is NULL.
    return joined.withColumns(
        {f"cum_{v}": F.when(F.col(f"__ok_{v}") + F.count(_c(v)).over(upto) > 0,
                            F.col(f"__o_{v}") + F.coalesce(F.sum(_c(v)).over(upto), F.lit(0)))
         for v in values}
    ).drop("__bucket", *[f"__o_{v}" for v in values], *[f"__ok_{v}" for v in values])
