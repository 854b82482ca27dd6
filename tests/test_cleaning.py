"""Cleaning and encoding operators on small built rows with blanks, NULLs and unseen levels."""

import pytest
from pyspark.sql import functions as F

from cairn.operators import cleaning as cl


@pytest.fixture(scope="module")
def df(spark):
    rows = [(1, "a", 1.0), (2, "b", 2.0), (3, "unknown", 3.0), (4, None, None), (5, "a", 100.0), (6, "", 4.0)]
    return spark.createDataFrame(rows, "id long, c string, x double")


def _col(df, name):
    return [r[name] for r in df.orderBy("id").collect()]


def test_placeholders_and_fills(df):
    assert _col(cl.sentinel_to_null(df, "c", ["unknown", ""]), "c") == ["a", "b", None, None, "a", None]
    assert _col(cl.fill_constant(df, {"c": "z"}, also=[""]), "c") == ["a", "b", "unknown", "z", "a", "z"]
    assert _col(cl.impute_mode(df, "c", tokens=["unknown", ""]), "c") == ["a", "b", "a", "a", "a", "a"]
    assert _col(cl.impute_mean(df, "x"), "x")[3] == pytest.approx(110.0 / 5)


def test_outliers_scale_and_standardize(df):
    capped = cl.replace_outliers(df, ["x"])
    # Quartiles of 1, 2, 3, 4, 100 are 2 and 4: fences -1 and 7, so 100 becomes 4.
    assert _col(capped, "x") == [1.0, 2.0, 3.0, None, 4.0, 4.0]
    assert _col(cl.min_max_scale(capped, ["x"]), "x") == [0.0, 1 / 3, 2 / 3, None, 1.0, 1.0]
    z = _col(cl.standardize(capped, ["x"]), "x_z")
    assert z[3] is None and sum(v for v in z if v is not None) == pytest.approx(0.0, abs=1e-12)


def test_encodings(spark, df):
    levels = cl.fit_levels(df.where(F.col("id") <= 2), ["c"])
    assert levels == {"c": ["a", "b"]}
    enc = cl.one_hot_fitted(df, levels).orderBy("id").collect()
    assert [(r["c_a"], r["c_b"]) for r in enc] == [(1, 0), (0, 1), (0, 0), (0, 0), (1, 0), (0, 0)]
    dropped = cl.one_hot_drop_first(df, levels)
    assert "c" not in dropped.columns and "c_a" not in dropped.columns and "c_b" in dropped.columns
    tags = spark.createDataFrame([(["x", "y"],), (None,), ([],)], "t array<string>")
    assert [r[0] for r in tags.select(cl.multi_hot(F.col("t"), ["y", "z"])).collect()] == [[1, 0], [0, 0], [0, 0]]
    assert _col(df.select("id", cl.ordinal_encode(F.col("c"), {"a": 1, "b": 2}).alias("o")), "o") == [
        1, 2, None, None, 1, None]


def test_too_many_levels_raise(df):
    assert cl.fit_levels(df, ["c"]) == {"c": ["", "a", "b", "unknown"]}
    with pytest.raises(ValueError, match="Column id"):
        cl.fit_levels(df, ["c", "id"], most=4)
