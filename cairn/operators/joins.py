"""Joins that filter one table by another."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cross_filter(df: DataFrame, related: DataFrame, key: str, predicate: Column) -> DataFrame:
    """Rows of ``df`` whose key occurs among the rows of ``related`` meeting ``predicate``.

    The keys are made distinct first, so that the related side is small enough to
    broadcast at run time wherever few keys qualify.
    """
    return df.join(related.where(predicate).select(key).distinct(), key, "left_semi")


def audit_links(tables: Mapping[str, DataFrame | None], links: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Check links between tables before they are joined: what finds no partner, and what would multiply rows.

    ``links`` names a table, its column, and the table that owns the key under the same column name. The result has
    one row per link: ``rows`` of the linking table, ``null_rows`` and ``unmatched_rows`` among
    them; and of its distinct keys ``unmatched_keys``, ``repeated_keys`` and the owner's
    ``unused_keys``. Keys compare exactly; null matches nothing. A table that is None counts as empty.

    Every table is read once, whatever the number of its links, and one grouping by link and
    key compares both sides, so that a very frequent key is summed up before it is sent.
    """
    spark = next(table for table in tables.values() if table is not None).sparkSession
    sides = []
    for name, table in tables.items():
        uses = [(i, column, False) for i, (linking, column, _) in enumerate(links) if linking == name]
        uses += [(i, column, True) for i, (_, column, owner) in enumerate(links) if owner == name]
        if table is not None and uses:
            entries = [F.struct(F.lit(i).alias("no"), F.col(c).cast("string").alias("key"), F.lit(owns).alias("owns")) for i, c, owns in uses]
            sides.append(table.select(F.explode(F.array(*entries)).alias("use")).select("use.*"))
    keys = reduce(DataFrame.union, sides).groupBy("no", "key").agg(F.count_if(~F.col("owns")).alias("n"), F.bool_or("owns").alias("owned"))
    known, linked = F.col("key").isNotNull(), F.col("n") > 0
    lacking = known & linked & ~F.col("owned")
    found = keys.groupBy("no").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(~known, F.col("n"))).alias("null_rows"),
        F.sum(F.when(lacking, F.col("n"))).alias("unmatched_rows"),
        F.count_if(lacking).alias("unmatched_keys"),
        F.count_if(known & (F.col("n") > 1)).alias("repeated_keys"),
        F.count_if(known & ~linked).alias("unused_keys"),
    )
    names = spark.createDataFrame([(i, f"{t}.{c}", owner) for i, (t, c, owner) in enumerate(links)], "no int, link string, owner string")
    return names.join(found, "no", "left").drop("no").na.fill(0)
