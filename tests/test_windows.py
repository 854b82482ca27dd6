"""Window operators against plain single-partition windows on small built rows,
with a hot group, ties broken by a key, unknown order values and unknown values."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cairn.operators import windows


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(3)
    data = []
    for i in range(400):
        g = "hot" if i % 3 else rng.choice(["a", "b", None])
        order = None if i % 37 == 0 else i * 7 % 401
        value = None if i % 23 == 0 else float(rng.randint(-50, 50))
        data.append((i, g, order, value))
    return spark.createDataFrame(data, "id long, g string, o long, v double")


def _as_set(df, cols):
    rows = [tuple(r[c] for c in cols) for r in df.collect()]
    return sorted(rows, key=lambda t: tuple((x is not None, x if x is not None else 0) for x in t))


def _close(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for p, q in zip(x, y):
            assert (p is None and q is None) or p == pytest.approx(q, rel=1e-12, abs=1e-9)


@pytest.mark.parametrize("n,block,full", [(1, 5, False), (5, 3, False), (5, 7, True), (50, 10, False)])
def test_rolling_mean_matches_plain_window(rows, n, block, full):
    got = windows.rolling_mean(rows, "g", "o", "v", n, full_only=full, tiebreak=["id"], block_rows=block)
    w = Window.partitionBy("g").orderBy(F.asc_nulls_last("o"), "id").rowsBetween(-(n - 1), 0)
    mean = F.avg("v").over(w)
    if full:
        mean = F.when(F.count(F.lit(1)).over(w) == n, mean)
    want = rows.withColumn("rolling_mean", mean)
    _close(_as_set(got, ["id", "rolling_mean"]), _as_set(want, ["id", "rolling_mean"]))


def test_rolling_mean_ungrouped(rows):
    got = windows.rolling_mean(rows, None, "id", "v", 10, full_only=True, block_rows=4)
    w = Window.orderBy("id").rowsBetween(-9, 0)
    want = rows.withColumn("rolling_mean", F.when(F.count(F.lit(1)).over(w) == 10, F.avg("v").over(w)))
    _close(_as_set(got, ["id", "rolling_mean"]), _as_set(want, ["id", "rolling_mean"]))


def test_running_total_matches_plain_window(rows):
    unique = rows.where(F.col("o").isNotNull()).dropDuplicates(["g", "o"])
    got = windows.running_total(unique, "g", "o", "v", "cum")
    w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, 0)
    _close(_as_set(got, ["id", "cum"]), _as_set(unique.withColumn("cum", F.sum("v").over(w)), ["id", "cum"]))


def test_top_k_and_best_row(rows):
    top = windows.top_k_per_group(rows, "g", "v", 3, tiebreak=["id"])
    w = Window.partitionBy("g").orderBy(F.desc_nulls_last("v"), "id")
    want = rows.withColumn("rank", F.row_number().over(w)).where("rank <= 3")
    assert _as_set(top, ["g", "rank", "id"]) == _as_set(want, ["g", "rank", "id"])
    best = windows.best_per_group(rows, "g", "v", tiebreak=["id"])
    assert _as_set(best, ["g", "id"]) == _as_set(want.where("rank = 1"), ["g", "id"])


def test_tail_mean_and_best_action(spark):
    df = spark.createDataFrame([(1, 1, 0.5), (1, 2, 0.5), (1, 3, 0.1), (2, 1, -1.0), (None, 4, 2.0), (None, 2, 2.0)],
                               "s long, a int, v double")
    got = {r["s"]: (r["best_action"], r["best_value"]) for r in windows.best_action(df, "s", "a", "v", 0.0).collect()}
    assert got == {1: (1, 0.5), 2: (None, -1.0), None: (2, 2.0)}
    t = windows.tail_mean(df, "s", "a", "v", n=2).collect()
    assert {r["s"]: (r["rows"], r["used"], r["tail_mean"]) for r in t} == {
        1: (3, 2, 0.3), 2: (1, 1, -1.0), None: (2, 2, 2.0)}
