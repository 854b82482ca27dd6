"""Ordered computations within groups: running totals, trailing means, top-k and
best rows per group, tail means and the best action per state.

None of these hands a whole group to one task. Running totals and trailing means
rank each group range by range (``operators.ranking``) and then work on
fixed-size blocks of consecutive ranks, so a group holding a third of the table
is spread over many tasks. Top-k and best-row selections are aggregates with
map-side combining: every task keeps at most k rows per group before the shuffle.
NULL order values sort after all others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.operators.ranking import rank_ranges, running_totals

# Rows per block of consecutive ranks for trailing windows.
BLOCK_ROWS = 100_000


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def _keys(by) -> list[str]:
    if by is None:
        return []
    return [by] if isinstance(by, str) else list(by)


def running_total(df: DataFrame, by, order: str, value: str, out: str | None = None) -> DataFrame:
    """Add ``out`` (default ``cum_<value>``): the sum of ``value`` over the group's rows
    up to and including this one in ``order``. ``order`` must be unique within a group."""
    keys = _keys(by)
    out = out or f"cum_{value}"
    return running_totals(df, keys, order, [value]).drop("_n").withColumnRenamed(f"cum_{value}", out)


def rolling_mean(df: DataFrame, by, order: str, value: str, n: int = 50, out: str = "rolling_mean",
                 full_only: bool = False, tiebreak: Sequence[str] = (), block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``out``: the mean of ``value`` over this row and up to n - 1 immediately
    preceding rows of its group in ``order`` (then ``tiebreak``). The first rows use the
    shorter frames available, or give NULL with ``full_only`` until n rows are in the frame.

    Each row gets its rank within the group; ranks are cut into blocks of
    ``block_rows`` (at least n - 1), and the last n - 1 rows of a block are copied into
    the next one as context, so every block computes its trailing frames alone.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    keys = _keys(by)
    size = max(block_rows, n - 1, 1)
    ranked = rank_ranges(df, keys, order, tiebreak=tiebreak).drop("_n")
    block = F.floor(F.col("_before") / F.lit(size)).cast("long")
    own = F.struct(block.alias("block"), F.lit(False).alias("context"))
    next_one = F.struct((block + 1).alias("block"), F.lit(True).alias("context"))
    is_tail = F.pmod(F.col("_before"), F.lit(size)) >= size - (n - 1)
    copies = ranked.select("*", F.inline(F.when(is_tail, F.array(own, next_one)).otherwise(F.array(own))).alias("__block", "__context"))
    frame = Window.partitionBy(*[_c(k) for k in keys], F.col("__block")).orderBy("_before").rowsBetween(-(n - 1), 0)
    mean = F.avg(_c(value)).over(frame)
    if full_only:
        mean = F.when(F.count(F.lit(1)).over(frame) == n, mean)
    return copies.withColumn(out, mean).where(~F.col("__context")).drop(
        "__block", "__context", "_before")


def top_k_per_group(df: DataFrame, by, score: str, k: int = 3, tiebreak: Sequence[str] = (),
                    rank: str = "rank") -> DataFrame:
    """The k rows with the highest ``score`` per group (ties by ``tiebreak`` ascending),
    numbered 1..k in ``rank``. Planned as a per-group limit before the window, so each
    task forwards at most k rows per group."""
    keys = _keys(by)
    order = [_c(score).desc_nulls_last()] + [_c(t).asc_nulls_last() for t in tiebreak]
    w = Window.partitionBy(*[_c(c) for c in keys]).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)


def best_per_group(df: DataFrame, by, score: str, tiebreak: Sequence[str] = (), highest: bool = True) -> DataFrame:
    """One whole row per group: the highest (or lowest) ``score``, ties by ``tiebreak``
    ascending; NULLs lose in every key. A minimum over a struct of the ordering keys
    and the row, so it combines map-side like any aggregate."""
    keys = _keys(by)
    cols = df.columns
    s = _c(score)
    parts = [s.isNull().alias("__s_unknown"), (-s if highest else s).alias("__s")]
    for i, t in enumerate(tiebreak):
        parts += [_c(t).isNull().alias(f"__t{i}_unknown"), _c(t).alias(f"__t{i}")]
    key = F.struct(*parts, F.struct(*[_c(c) for c in cols]).alias("__row"))
    return df.groupBy(*[_c(c) for c in keys]).agg(F.min(key).alias("__k")).select("__k.__row.*")


def tail_mean(df: DataFrame, by, order: str, value: str, n: int = 100, carry: Sequence[str] = ()) -> DataFrame:
    """Per group: any value of each ``carry`` column, ``rows``, ``used`` = min(n, rows)
    and ``tail_mean``, the mean of ``value`` over the ``used`` latest rows in ``order``
    (ranked range by range)."""
    keys = _keys(by)
    ranked = rank_ranges(df, keys, order, descending=True)
    latest = F.col("_before") < n
    return ranked.groupBy(*[_c(c) for c in keys]).agg(
        *[F.first(_c(c)).alias(c) for c in carry],
        F.count(F.lit(1)).alias("rows"), F.count_if(latest).alias("used"),
        F.avg(F.when(latest, _c(value))).alias("tail_mean"))


def best_action(df: DataFrame, state: str, action: str, value: str, floor: float | None = None) -> DataFrame:
    """Per state: ``best_value``, its largest value, and ``best_action``, the lowest
    action holding it (NULL when ``best_value`` is at most ``floor``). One aggregate; an
    unknown state is one more state, and unknown values and actions lose."""
    v, a = _c(value), _c(action)
    # The smallest of these has the largest value; NaN counts as larger than any number.
    row = F.struct((~F.isnan(v)).alias("number"), (-v).alias("down"), a.isNull().alias("unknown"), a.alias("action"), v.alias("value"))
    best = df.groupBy(_c(state)).agg(F.min(F.when(v.isNotNull(), row)).alias("__best"))
    chosen = F.col("__best.action") if floor is None else F.when(F.col("__best.value") > floor, F.col("__best.action"))
    return best.select(_c(state), chosen.alias("best_action"), F.col("__best.value").alias("best_value"))
