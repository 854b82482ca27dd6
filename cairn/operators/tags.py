"""Aggregates over delimited tag lists (such as 'SQL|Python|Go'): tag counts, top
tags, mean of a value per tag, shares with an 'Other' remainder, means per pair of
top tags, and a pivoted table of means.

A tag list is split in the task that reads the row, so tags never need a join to
their row; counts and means are grouped aggregates with partial aggregation, and
the top lists that other steps use as literals are bounded by their ``n``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions.scalars import split_tokens, strip_text
from cairn.operators.aggregates import number_rows, with_one_row
from cairn.session import cut_lineage

# Separator of the tag lists written by the denormalizing joins.
SEP = "|"


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def explode_tags(df: DataFrame, col: str, out: str, keep: Sequence[str] = (), sep: str = SEP) -> DataFrame:
    """One row per stripped, non-blank token of ``col``; NULL text gives no rows."""
    return df.select(*keep, F.explode(split_tokens(_c(col), sep)).alias(out))


def linked_names(bridge: DataFrame, names: DataFrame, key: str, name_key: str, name: str, out: str) -> DataFrame:
    """The distinct (key, name) pairs of a bridge table: names without outer white space, found by exact key, none blank."""
    named = names.select(name_key, strip_text(name).alias(out)).where(_c(out) != "")
    return bridge.join(named, name_key).select(key, out).distinct()


def tag_counts(df: DataFrame, col: str, out: str, sep: str = SEP) -> DataFrame:
    """(tag, count) over all rows; a tag repeated within a row counts each time."""
    return explode_tags(df, col, out, sep=sep).groupBy(out).agg(F.count(F.lit(1)).alias("count"))


def top_tags(df: DataFrame, col: str, out: str, n: int, sep: str = SEP) -> DataFrame:
    """The n most frequent tags, ties by tag ascending, ranked 1..n."""
    top = tag_counts(df, col, out, sep).orderBy(F.desc("count"), F.asc(out)).limit(n)
    return number_rows(top, [F.desc("count"), F.asc(out)])


def top_tag_list(df: DataFrame, col: str, n: int, sep: str = SEP) -> list[str]:
    """The n most frequent tags as a Python list (bounded by n) for use as a literal."""
    return [r["tag"] for r in top_tags(df, col, "tag", n, sep).orderBy("rank").collect()]


def mean_by_tag(df: DataFrame, col: str, value: str, n: int = 20, out: str = "tag", sep: str = SEP) -> DataFrame:
    """The n tags with the highest mean ``value`` over (row, tag) pairs, ties by tag:
    (rank, tag, mean_<value>, n_<value>). No minimum support."""
    pairs = explode_tags(df, col, out, [value], sep)
    stats = pairs.groupBy(out).agg(F.avg(_c(value)).alias(f"mean_{value}"), F.count(_c(value)).alias(f"n_{value}"))
    order = [F.desc_nulls_last(f"mean_{value}"), F.asc(out)]
    return number_rows(stats.orderBy(*order).limit(n), order)


def share_with_other(df: DataFrame, col: str, n: int = 15, other: str = "Other", sep: str = SEP) -> DataFrame:
    """(rank, label, is_other, count, share) for the n most mentioned tags and one
    ``other`` row holding every remaining mention (only when some tag is left over);
    shares are percentages of all mentions. The remainder is the total minus the top
    n, so only n rows are ever ordered. The counts (one row per distinct tag) are
    written once to the shared checkpoint folder, since the top list, the totals and
    the remainder all read them and would otherwise each redo the input's joins."""
    counts = cut_lineage(tag_counts(df, col, "label", sep))
    order = [F.desc("count"), F.asc("label")]
    top = number_rows(counts.orderBy(*order).limit(n), order)
    totals = counts.agg(F.sum("count").alias("__all"), F.count(F.lit(1)).alias("__tags"))
    rest = with_one_row(top.agg(F.sum("count").alias("__top")), totals).where(F.col("__tags") > n).select(
        F.lit(n + 1).cast("int").alias("rank"), F.lit(other).alias("label"), F.lit(True).alias("is_other"),
        (F.col("__all") - F.coalesce(F.col("__top"), F.lit(0))).cast("long").alias("count"))
    both = top.select(F.col("rank").cast("int"), "label", F.lit(False).alias("is_other"),
                      F.col("count").cast("long")).unionByName(rest)
    return with_one_row(both, totals.select("__all")).select(
        "rank", "label", "is_other", "count", (F.lit(100.0) * F.col("count") / F.col("__all")).alias("share"))


def tag_pair_means(df: DataFrame, a: str, b: str, value: str, na: int = 10, nb: int = 10,
                   names: tuple[str, str] = ("a", "b"), sep: str = SEP) -> DataFrame:
    """Mean ``value`` and row count per pair of a top-``na`` tag of ``a`` and a
    top-``nb`` tag of ``b`` found on the same row. Each top list is counted over all
    rows first; a row yields at most na x nb pairs."""
    top_a = top_tag_list(df, a, na, sep)
    top_b = top_tag_list(df, b, nb, sep)
    arr_a = F.array(*[F.lit(s) for s in top_a]) if top_a else F.array().cast("array<string>")
    arr_b = F.array(*[F.lit(s) for s in top_b]) if top_b else F.array().cast("array<string>")
    rows = df.select(
        _c(value).alias("__v"),
        F.filter(split_tokens(_c(a), sep), lambda x: F.array_contains(arr_a, x)).alias("__a"),
        F.filter(split_tokens(_c(b), sep), lambda x: F.array_contains(arr_b, x)).alias("__b"),
    ).where(F.col("__v").isNotNull())
    pairs = rows.select("__v", F.explode("__a").alias(names[0]), "__b") \
        .select("__v", names[0], F.explode("__b").alias(names[1]))
    return pairs.groupBy(*names).agg(F.avg("__v").alias(f"mean_{value}"), F.count(F.lit(1)).alias("n"))


def pivot_mean(df: DataFrame, index: str, columns: str, value: str, levels: Sequence, count: str | None = None,
               overall: str | None = None) -> DataFrame:
    """One row per ``index`` value and one column per listed level of ``columns``,
    holding the mean ``value`` (NULL where the pair has none). The levels are given,
    so Spark does not scan for them and the width is fixed by the caller. ``count`` and
    ``overall`` name columns for the rows and the mean of all levels, unlisted ones too."""
    means = [F.avg(F.when(_c(columns) == level, _c(value))).alias(str(level)) for level in levels]
    totals = ([F.count(F.lit(1)).alias(count)] if count else []) + ([F.avg(_c(value)).alias(overall)] if overall else [])
    return df.groupBy(_c(index)).agg(*totals, *means)
