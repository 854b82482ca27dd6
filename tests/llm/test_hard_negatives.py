import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cairn.llm import hard_negatives as mining

SCHEMA = "vec_id bigint, label int, embedding array<float>, x string"


def by_scan(rows, is_anchor, positives=5, negatives=3) -> list[tuple]:
    """Score every anchor against every row."""
    found = []
    vectors = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, _, v, *_ in rows}
    for anchor, label, *_ in filter(lambda r: is_anchor(r[0]), rows):
        ranked = sorted((-int(vectors[anchor] @ vectors[i]), i, other) for i, other, *_ in rows if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            inside = [r for r in ranked if r[2] != label and 50 * -score <= 100 * -r[0] <= 95 * -score][:negatives]
            found += [(anchor, positive, k + 1, i, -score, -s) for k, (s, i, _) in enumerate(inside)]
    return sorted(found)


def test_negatives_equal_a_scan(spark, monkeypatch):
    monkeypatch.setattr(mining, "TREE_ANCHORS", 12)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(8, 12)) * 0.4
    vectors = [(centres[i % 8] + rng.normal(size=12) * 0.1).round(2).tolist() for i in range(700)]
    # Copies tie with each other.
    rows = [(i, i % 3, vectors[i % 8 if i % 5 == 0 else i], "") for i in range(700)]
    found = mining.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).collect()
    assert sorted(map(tuple, found)) == by_scan(rows, lambda i: i % 20 == 0)


def test_bounds_spare_scores():
    rng = np.random.default_rng(4)
    vectors = np.repeat(rng.integers(-99, 99, (4, 8)), 25, axis=0) + rng.integers(0, 2, (100, 8))
    tree = mining._spanning_tree(pa.table({"vec_id": range(100), "x": vectors.tolist()}))
    x = rng.integers(-99, 99, (50, 8)).astype(float)
    scored = 0
    ordered = np.array(tree["x"].to_pylist())
    for i, wanted, scores in mining._scored(tree, x, lambda i, low, high: high >= 15_000):
        exact = x @ ordered[i]
        assert set(np.flatnonzero(exact >= 15_000)) <= set(wanted) and np.array_equal(scores, exact[wanted])
        scored += len(wanted)
    assert scored < 0.5 * 100 * 50


def test_odd_rows(spark):
    one, nan = [1.0, 0.5], float("nan")
    rows = [(0, 1, one, "a"), (1, 1, one, ""), (2, 2, [0.5, 0.4], ""), (2, 2, [0.5, 0.4], ""), (None, 2, one, ""), (3, None, one, "")]
    rows += [(4, 2, None, ""), (5, 2, [], ""), (6, 2, [None, 1.0], ""), (7, 2, [nan, 1.0], ""), (8, 2, [0.6, 0.4, 0.1], "")]
    found = mining.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert list(map(tuple, found)) == [(0, 1, 1, 2, 256 * 256 + 128 * 128, 128 * 256 + 102 * 128)]
    assert mining.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0
    assert mining.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 99).count() == 0
