"""Tag aggregates on small built rows: blanks, padded and repeated tags, NULL lists."""

import pytest

from cairn.operators import tags


@pytest.fixture(scope="module")
def df(spark):
    rows = [(1, "a|b", "x", 10.0), (2, " a |c", "x|y", 20.0), (3, None, "y", 30.0), (4, "a||a", None, None),
            (5, "d", "z", 50.0)]
    return spark.createDataFrame(rows, "id long, t string, u string, v double")


def test_share_with_other_adds_the_remainder(df):
    out = {r["label"]: (r["rank"], r["count"], r["share"]) for r in tags.share_with_other(df, "t", 2).collect()}
    # Mentions: a 4, b 1, c 1, d 1; the top two are a and b (ties by name).
    assert out == {"a": (1, 4, pytest.approx(400 / 7)), "b": (2, 1, pytest.approx(100 / 7)),
                   "Other": (3, 2, pytest.approx(200 / 7))}
    assert "Other" not in {r["label"] for r in tags.share_with_other(df, "t", 4).collect()}


def test_mean_by_tag_and_pairs(df):
    top = tags.mean_by_tag(df, "t", "v", 2).collect()
    assert [(r["tag"], r["mean_v"], r["n_v"]) for r in top] == [("d", 50.0, 1), ("c", 20.0, 1)]
    pairs = {(r["a"], r["b"]): (r["mean_v"], r["n"]) for r in tags.tag_pair_means(df, "t", "u", "v", 1, 2).collect()}
    assert pairs == {("a", "x"): (15.0, 2), ("a", "y"): (20.0, 1)}


def test_pivot_mean(df):
    wide = {r["t"]: (r["x"], r["y"]) for r in tags.pivot_mean(df, "t", "u", "v", ["x", "y"]).collect()}
    assert wide["a|b"] == (10.0, None) and wide[None] == (None, 30.0)
