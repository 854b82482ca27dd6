"""Hard negatives: rows of another label that score close to, but below, an anchor's best rows of its own label.

Scores are inner products. Anchors are joined to trees by their shortest connections. For a
child c of an anchor p and any row v, the score <c, v> lies within |c - p| * |v| of <p, v>. So
a row's score is bounded from anchor to anchor down the tree, beginning at the origin, where
all scores are 0. Only rows whose bounds reach into the window that an anchor looks for are scored
anew; the others pass their bounds on.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.llm.vectors import matrix, of_common_length, whole_steps
from cairn.session import cut_lineage

STEPS = 256
POSITIVES, NEGATIVES = 5, 3
# A negative's score as percentages of the positive's.
LOWEST_PERCENT, HIGHEST_PERCENT = 50, 95
TREE_ANCHORS = 1024
# Rows that a task takes against a tree in all, and at once.
MOST_ROWS, ROWS_AT_ONCE = 1 << 17, 1 << 11
# Bounds are widened by this share of themselves, far more than rounding can take from them.
SLACK = 1e-9


def _spanning_tree(anchors: pa.Table) -> pa.Table:
    """Order anchors so that each comes after its ``parent``, with ``edge``, the distance to it; the first one's is the origin."""
    x = matrix(anchors["x"].combine_chunks()).astype(float)
    squares = (x * x).sum(axis=1)
    distance, parent = squares.copy(), np.full(len(x), -1)
    place, order, edge = np.full(len(x), -1), [], []
    waiting = np.ones(len(x), bool)
    for i in range(len(x)):
        one = int(np.argmin(np.where(waiting, distance, np.inf)))
        waiting[one], place[one] = False, i
        order.append(one)
        edge.append(math.sqrt(max(distance[one], 0)))
        to_one = squares + squares[one] - 2 * (x @ x[one])
        nearer = waiting & ((to_one < distance) | (i == 0))
        distance[nearer], parent[nearer] = to_one[nearer], one
    above = np.where(parent[order] < 0, -1, place[parent[order]])
    ordered = anchors.take(order)
    return ordered.append_column("place", pa.array(range(len(x)), pa.int64())).append_column("parent", pa.array(above)).append_column("edge", pa.array(edge))


def _scored(anchors: pa.Table, x: np.ndarray, reach: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor the rows whose bounds reach into its window, by their numbers, with exact scores.

    ``reach`` gets an anchor's number and all rows' lower and upper bounds, and tells which rows are wanted.
    """
    vectors, lengths = matrix(anchors["x"].combine_chunks()).astype(float), np.sqrt((x * x).sum(axis=1))
    middle, apart = np.zeros((2, len(vectors) + 1, len(x)))  # the last one is the origin
    for i, (parent, edge) in enumerate(zip(anchors["parent"].to_pylist(), anchors["edge"].to_pylist())):
        middle[i] = middle[parent]
        apart[i] = (apart[parent] + edge * lengths) * (1 + SLACK) + SLACK
        wanted = np.flatnonzero(reach(i, middle[i] - apart[i], middle[i] + apart[i]))
        scores = x[wanted] @ vectors[i]
        middle[i, wanted], apart[i, wanted] = scores, 0
        yield i, wanted, scores


def _first(k: int, scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The places of the k highest scores, ties by smaller id."""
    if len(scores) > k:
        some = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return some[np.lexsort((ids[some], -scores[some]))[:k]]
    return np.lexsort((ids, -scores))


def _blocks(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of some rows at a time."""
    for at in range(0, len(rows), ROWS_AT_ONCE):
        part = rows.slice(at, ROWS_AT_ONCE)
        yield part["vec_id"].to_numpy(), part["label"].to_numpy(), matrix(part["x"].combine_chunks()).astype(float)


def _ordered(anchors: pa.Table) -> pa.Table:
    return anchors.sort_by("place")


def _table(found: list[tuple], schema: list[tuple[str, pa.DataType]]) -> pa.Table:
    columns = zip(*found) if found else [[] for _ in schema]
    return pa.table([pa.array(np.concatenate(c) if found else [], kind) for c, (_, kind) in zip(columns, schema)], [name for name, _ in schema])


def _best_positives(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The k best rows of each anchor's label among some rows."""

    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        anchors, found = _ordered(anchors), []
        own_ids, own_labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        for ids, labels, x in _blocks(rows):

            def reach(i: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                other = (labels == own_labels[i]) & (ids != own_ids[i])
                # k rows are surely as good as the k-th highest lower bound, so none below it is needed.
                sure = np.partition(low[other], -k)[-k] if other.sum() > k else -np.inf
                return other & (high >= sure)

            for i, wanted, scores in _scored(anchors, x, reach):
                best = _first(k, scores, ids[wanted])
                found.append((np.full(len(best), own_ids[i]), ids[wanted[best]], scores[best]))
        return _table(found, [("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.float64())])

    return search


def _best_negatives(k: int, lowest: int, highest: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For each score of an anchor's positives the k best rows of other labels in the window below it, among some rows."""

    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        anchors, found = _ordered(anchors), []
        own_ids, own_labels, positives = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), anchors["positives"].to_pylist()
        for ids, labels, x in _blocks(rows):

            def reach(i: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                if not positives[i]:
                    return np.zeros(len(low), bool)
                inside = (100 * high >= lowest * min(positives[i])) & (100 * low <= highest * max(positives[i]))
                return inside & (labels != own_labels[i])

            for i, wanted, scores in _scored(anchors, x, reach):
                for positive in positives[i] or []:
                    inside = np.flatnonzero((100 * scores >= lowest * positive) & (100 * scores <= highest * positive))
                    best = inside[_first(k, scores[inside], ids[wanted[inside]])]
                    found.append((np.full(len(best), own_ids[i]), np.full(len(best), positive), ids[wanted[best]], scores[best]))
        names = [("anchor_id", pa.int64()), ("positive_score", pa.float64()), ("negative_id", pa.int64()), ("negative_score", pa.float64())]
        return _table(found, names)

    return search


def _ranked(found: DataFrame, by: list[str], score: str, row: str, k: int) -> DataFrame:
    """The k highest scores of each group over all tasks, with ``rank``; ties go to the smaller id."""
    place = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc(score), row))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    lowest: int = LOWEST_PERCENT,
    highest: int = HIGHEST_PERCENT,
) -> DataFrame:
    """Mine hard negatives for the rows that ``is_anchor``, a condition on ``vec_id``, picks.

    An anchor's positives are the rows of its ``label`` with the highest scores. For each of
    them the result has the best rows of other labels that score from ``lowest`` to
    ``highest`` percent of it: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``. Equal scores go to the smaller id. Vectors are
    taken in steps of 1/256, so that scores are whole numbers.

    Rows with a null id, label, vector or entry, or with one that is not finite, take no part,
    nor do vectors shorter or longer than most. Of rows that share an id, the one with the smallest
    label and vector counts. A positive without rows in its window, or an empty table, gives no row.

    Every anchor meets every row, in blocks: trees of about TREE_ANCHORS anchors with parts of
    at most about MOST_ROWS rows. A task returns only its best few rows for each anchor.
    """
    rows = embeddings.select("vec_id", "label", whole_steps("embedding", STEPS).alias("x")).where("vec_id IS NOT NULL AND label IS NOT NULL")
    rows = of_common_length(rows).groupBy("vec_id").agg(F.min(F.struct("label", "x")).alias("row"))
    rows = cut_lineage(rows.select(F.col("vec_id").cast("bigint"), F.col("row.label").cast("bigint").alias("label"), "row.x"))
    anchors, n = rows.where(is_anchor), rows.count()
    trees = math.ceil(anchors.count() / TREE_ANCHORS)
    # With the square root, neither the number of parts nor that of the rows in one grows fast.
    parts = max(1, math.isqrt(n) // 8, n // MOST_ROWS)

    def dealt(some: DataFrame, name: str, number: int) -> DataFrame:
        return some.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(max(1, number))).cast("int"))

    def met(some: DataFrame, function: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply a function to every tree with every part of the rows."""
        every_part = some.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        every_tree = dealt(rows, "part", parts).withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(max(0, trees - 1)))))
        return every_part.groupBy("tree", "part").cogroup(every_tree.groupBy("tree", "part")).applyInArrow(function, schema)

    columns = "vec_id bigint, label bigint, x array<bigint>, tree int, place bigint, parent bigint, edge double"
    forest = cut_lineage(dealt(anchors, "tree", trees).groupBy("tree").applyInArrow(_spanning_tree, columns))
    found = met(forest, _best_positives(positives), "anchor_id bigint, positive_id bigint, positive_score double")
    best = cut_lineage(_ranked(found, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank"))

    scores = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("positives"))
    schema = "anchor_id bigint, positive_score double, negative_id bigint, negative_score double"
    found = met(forest.join(scores, "vec_id", "left"), _best_negatives(negatives, lowest, highest), schema)
    mined = _ranked(found, ["anchor_id", "positive_score"], "negative_score", "negative_id", negatives)
    return best.join(mined, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", *(F.col(c).cast("bigint") for c in ("positive_score", "negative_score"))
    )


def hard_negatives_query(spark: SparkSession, root: str) -> DataFrame:
    """Anchors are every fiftieth id. Every seventh row counts under the next of ten labels, as if mislabelled."""
    embeddings = spark.read.parquet(f"{root}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(embeddings.withColumn("label", label), F.col("vec_id") % 50 == 0)
