"""Distributed ranks, exact quantiles and running totals against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.operators.ranking import exact_quantiles, rank_ranges, running_totals
from cairn.operators.windows import rolling_mean


@pytest.fixture(scope="module")
def skewed(spark):
    rng = np.random.default_rng(7)
    rows = []
    # One hot group holds about a third of the rows; values repeat; some are NULL.
    for i in range(3000):
        g = "hot" if i % 3 == 0 else f"g{i % 17}"
        v = None if i % 41 == 0 else float(rng.integers(0, 200)) / 4
        rows.append((i, g, v))
    rows.append((99999, "single", 5.0))
    return spark.createDataFrame(rows, "id long, g string, v double")


def numpy_quantiles(values, probs):
    return [float(np.quantile(np.array(values), p, method="linear")) for p in probs]


def test_exact_quantiles_match_numpy(skewed):
    probs = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {r["g"]: r for r in exact_quantiles(skewed, ["g"], "v", probs).collect()}
    local = skewed.collect()
    for g in {r["g"] for r in local}:
        vals = [r["v"] for r in local if r["g"] == g and r["v"] is not None]
        want = numpy_quantiles(vals, probs)
        assert got[g]["n"] == len(vals)
        assert [got[g][f"q{i}"] for i in range(len(probs))] == pytest.approx(want, rel=1e-12)


def test_exact_quantiles_ignore_partitioning(skewed):
    a = sorted(tuple(r) for r in exact_quantiles(skewed, ["g"], "v", [0.5]).collect())
    b = sorted(tuple(r) for r in exact_quantiles(skewed.repartition(11, "id"), ["g"], "v", [0.5]).collect())
    assert a == b


def test_rank_ranges_is_a_permutation(skewed):
    ranked = rank_ranges(skewed.where(F.col("v").isNotNull()), ["g"], "v", tiebreak=["id"]).collect()
    by_group = {}
    for r in ranked:
        by_group.setdefault(r["g"], []).append(r)
    for rows in by_group.values():
        assert sorted(r["_before"] for r in rows) == list(range(len(rows)))
        ordered = sorted(rows, key=lambda r: (r["v"], r["id"]))
        assert [r["_before"] for r in ordered] == list(range(len(rows)))


def test_running_totals_descending(spark):
    rows = [(float(i), i % 3, 1) for i in range(500)]
    df = spark.createDataFrame(rows, "s double, pos long, neg long")
    got = {r["s"]: r["cum_pos"] for r in running_totals(df, [], "s", ["pos"], descending=True).collect()}
    expected, acc = {}, 0
    for s, pos, _ in sorted(rows, reverse=True):
        acc += pos
        expected[s] = acc
    assert got == expected


@pytest.mark.parametrize("descending", [False, True])
def test_order_columns_keep_their_type(spark, descending):
    big = 2**53
    rows = [(big + i, f"{i:04d}", i) for i in range(300)] + [(None, None, 1000)]
    df = spark.createDataFrame(rows, "n long, s string, id long")
    for order in ("n", "s"):
        ranks = {r["id"]: r["_before"] for r in rank_ranges(df, [], order, descending=descending, ranges=8).collect()}
        assert ranks == {i: 299 - i if descending else i for i in range(300)} | {1000: 300}
        sums = {r["id"]: r["cum_id"] for r in running_totals(df, [], order, ["id"], descending=descending).collect()}
        assert sums[150] == sum(range(150, 300) if descending else range(151)) and sums[1000] == sum(range(300)) + 1000


def test_ranges_cut_between_equal_values(spark):
    df = spark.range(4000).selectExpr("id", "CAST(IF(id < 3000, NULL, 5) AS INT) AS v").withColumn("t", 4000 - F.col("id"))
    ranks = {r["id"]: r["_before"] for r in rank_ranges(df, [], "v", tiebreak=["t"]).collect()}
    assert ranks == {i: 3999 - i for i in range(4000)}


def test_trailing_means_need_few_shuffles(skewed):
    plan = rolling_mean(skewed, "g", "v", "id", 5, tiebreak=["id"])._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.count("Exchange") < 10
