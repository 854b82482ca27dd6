"""Grouped totals, means, counts and top-n tables.

Every aggregate here is a declarative Spark aggregate, so Spark plans a partial
(map-side) aggregation before the shuffle: a key that holds a third of all rows
costs one partial row per task, not a third of the table in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.operators.ranking import null_safe_join


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def sum_by(df: DataFrame, key: str | Sequence[str], value: str, keep_null_keys: bool = False,
           total: str = "total", count: str | None = "rounds") -> DataFrame:
    """Sum of ``value`` per key with NULL values as 0, and the row count.

    Rows with a NULL key are left out unless ``keep_null_keys``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if not keep_null_keys:
        for k in keys:
            df = df.where(_c(k).isNotNull())
    aggs = [F.coalesce(F.sum(_c(value)), F.lit(0)).cast("double").alias(total)]
    if count:
        aggs.append(F.count(F.lit(1)).alias(count))
    return df.groupBy(*keys).agg(*aggs)


CALENDAR_PARTS = {
    "year": lambda d: F.year(d),
    "month": lambda d: F.month(d),
    # 1 = Monday .. 7 = Sunday
    "weekday": lambda d: F.weekday(d) + 1,
}


def calendar_profile(df: DataFrame, date: str, value: str, part: str) -> DataFrame:
    """Row count and sum of ``value`` per year, month of year or weekday of ``date``."""
    period = CALENDAR_PARTS[part](_c(date))
    return (df.where(_c(date).isNotNull()).groupBy(period.alias("period"))
            .agg(F.count(F.lit(1)).alias("count"), F.sum(_c(value)).alias("sum"))
            .select(F.lit(part).alias("part"), "period", "count", "sum"))


def top_groups(df: DataFrame, key: str, value: str | None = None, n: int = 10, how: str = "sum",
               label: str = "label", measure: str = "total") -> DataFrame:
    """The n largest groups by sum (NULL as 0), mean or row count; ties by key ascending;
    NULL keys ignored. Ranked 1..n. Planned as a top-k (``TakeOrderedAndProject``)."""
    grouped = df.where(_c(key).isNotNull()).groupBy(_c(key).alias(label))
    if how == "sum":
        agg = F.coalesce(F.sum(_c(value)), F.lit(0)).cast("double")
    elif how == "mean":
        agg = F.avg(_c(value))
    else:
        agg = F.count(F.lit(1))
    top = grouped.agg(agg.alias(measure)).orderBy(F.desc_nulls_last(measure), F.asc(label)).limit(n)
    return number_rows(top, [F.desc_nulls_last(measure), F.asc(label)])


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add 1-based ``rank`` in ``order`` to a small, already-limited table."""
    w = Window.orderBy(*order)
    return df.select(F.row_number().over(w).cast("int").alias(name), *[_c(c) for c in df.columns])


def frequency_table(df: DataFrame, col: str, decimals: int = 2) -> DataFrame:
    """Count and percentage per non-null level; NULL is left out of both."""
    counts = df.where(_c(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    return with_one_row(counts, counts.agg(F.sum("count").alias("__all"))).select(
        _c(col), "count", F.round(F.lit(100.0) * F.col("count") / F.col("__all"), decimals).alias("pct"))


def with_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row table (a global total) to every row of ``df``.

    The one-row side is broadcast; no rows are multiplied.
    """
    return df.crossJoin(F.broadcast(one_row))


def contingency(df: DataFrame, a: str, b: str, dense: bool = False) -> DataFrame:
    """Two-way counts; with ``dense``, every pair of present levels, zeros included."""
    counts = df.groupBy(a, b).agg(F.count(F.lit(1)).alias("count"))
    if not dense:
        return counts
    # The level lists are each table's distinct values of one column: bounded by
    # the number of categories, so their product is small.
    grid = df.select(a).distinct().crossJoin(df.select(b).distinct())
    return null_safe_join(grid, counts, [a, b], "left").withColumn(
        "count", F.coalesce(F.col("count"), F.lit(0)).cast("long"))


def distinct_values(df: DataFrame, cols: Sequence[str], drop_null: bool = True,
                    field: str = "field", value: str = "value") -> DataFrame:
    """Distinct values of several columns as (field, value) rows, in one pass."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias(field), _c(c).cast("string").alias(value))
                                for c in cols]))
    out = df.select(pairs.alias("__p")).select(f"__p.{field}", f"__p.{value}")
    if drop_null:
        out = out.where(F.col(value).isNotNull())
    return out.distinct()
