"""Connected components of a graph of links, by alternating star contractions on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.session import cut_lineage


def _toward_smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("parent").alias("child"), F.col("child").alias("parent")))
    smallest = both.groupBy(F.col("child").alias("node")).agg(F.min("parent").alias("least"))
    return (
        both.where("parent > child")
        .join(smallest, F.col("child") == F.col("node"))
        .select(F.col("parent").alias("child"), F.least("node", "least").alias("parent"))
        .distinct()
    )


def _toward_smallest_parent(edges: DataFrame) -> DataFrame:
    """Link every node and its other parents to the smallest of its parents."""
    smallest = edges.groupBy(F.col("child").alias("node")).agg(F.min("parent").alias("least"))
    others = edges.join(smallest, F.col("child") == F.col("node")).where("parent > least")
    return (
        others.select(F.col("parent").alias("child"), F.col("least").alias("parent"))
        .unionByName(smallest.select(F.col("node").alias("child"), F.col("least").alias("parent")))
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for all nodes that a link changes.

    ``links`` has two columns of comparable ids, in any order. A node that is the smallest
    of its component, or has no link, gets no row. The number of passes grows with the
    logarithm of the longest chain; every pass is stored, so lost executors cost one pass.
    """
    a, b = (F.col(name) for name in links.columns)
    edges = links.select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent")).where("child > parent").distinct()
    edges, before = cut_lineage(edges), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("child", "parent").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.select(F.col("child").alias("node"), F.col("parent").alias("component"))
        before = state
        edges = cut_lineage(_toward_smallest_parent(_toward_smallest_neighbour(edges)))
