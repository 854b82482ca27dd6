"""Edge cases of the scalar functions and small operators, on rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cairn.functions import scalars as S
from cairn.operators import filters, schema
from cairn.operators.aggregates import sum_by


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def col_values(df, expr):
    return [r[0] for r in df.select(expr.alias("x")).collect()]


def test_snake_case_names(spark):
    df = spark.createDataFrame([(1,)], "` Funds Raised ($M) ` int")
    assert schema.snake_case_columns(df).columns == ["funds_raised_m"]


def test_snake_case_collision_raises(spark):
    df = spark.createDataFrame([(1, 2)], "`a b` int, `a-b` int")
    with pytest.raises(ValueError):
        schema.snake_case_columns(df)


def test_first_populated_takes_whole_column(spark):
    df = spark.createDataFrame([(None, None, 2), (None, 1, 3)], "a int, b int, c int")
    chosen = schema.first_populated(df, {"t": ["a", "b", "c"]})
    assert chosen == {"t": "b"}
    assert col_values(df, F.col(chosen["t"])) == [None, 1]


def test_to_numeric(spark):
    df = one_col(spark, ["1e3", "5%", "NaN", "1d", " 12.0 ", "1,234", "-137", "unknown", "", None])
    assert col_values(df, S.to_numeric("v")) == [1000.0, None, None, None, 12.0, None, -137.0, None, None, None]


def test_token_flag(spark):
    df = one_col(spark, ["Remote", " yes", None, "1.0", "Y", "0", "no", "t"])
    assert col_values(df, S.token_flag("v")) == [True, False, False, True, True, False, False, True]


def test_truthy_flag(spark):
    df = one_col(spark, [" FALSE ", "no", "", None, "True"])
    assert col_values(df, S.truthy_flag("v")) == [0, 1, 0, 0, 1]
    assert col_values(df, S.truthy_flag("v", null_as=1))[3] == 1


def test_last_token(spark):
    df = one_col(spark, ["Austin, TX, USA,", ",", "Belbelia  ", None, "A,  ,  "])
    assert col_values(df, S.last_token("v")) == ["USA", ",", "Belbelia", None, "A"]


def test_first_token(spark):
    df = one_col(spark, ["|Software", " Media | Retail", None, "  "])
    assert col_values(df, S.first_token("v", "|")) == ["Unknown", "Media", "Unknown", "Unknown"]


def test_split_tokens_quotes_the_separator(spark):
    df = one_col(spark, ["C++| Go ||C", None])
    assert col_values(df, S.split_tokens("v", "|")) == [["C++", "Go", "C"], None]


def test_parse_timestamp_formats(spark):
    df = one_col(spark, ["2023-01-05", "3/4/2021", "2020-07-07T09:30:00Z", "TBD", "", None])
    got = col_values(df, S.parse_timestamp("v"))
    assert got == [dt.datetime(2023, 1, 5), dt.datetime(2021, 3, 4), dt.datetime(2020, 7, 7, 9, 30), None, None, None]


def test_weighted_score(spark):
    df = spark.createDataFrame([(525.0, 1.0, 1.0, 1.0)], "p double, o double, b double, f double")
    terms = [("p", 0.45, 10000.0, 0.0, 2.0, 0.0), ("o", 0.25, 3.0, 0.0, 1.0, 1.5),
             ("b", 0.20, 5.0, 0.0, 1.0, 0.0), ("f", 0.10, 5.0, 0.0, 1.0, 0.0)]
    assert col_values(df, S.weighted_score(terms))[0] == pytest.approx(0.1669583, abs=1e-7)


def test_format_measure(spark):
    df = one_col(spark, [1234567.9, -2.7, None], "v double")
    assert col_values(df, S.format_measure("v")) == ["1,234,567", "-2", "—"]
    assert col_values(df, S.format_measure("v", 3))[0] == "1,234,567.900"


def test_safe_corr_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 3.0), (3.0, 3.0)], "a double, b double")
    assert df.agg(S.safe_corr("a", "b")).first()[0] is None


def test_filter_dates_upper_bound_is_midnight(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 12, 31, 0, 0),), (dt.datetime(2025, 12, 31, 9, 0),), (None,)],
                               "d timestamp_ntz")
    assert filters.filter_dates(df, "d").count() == 1


def test_filter_non_negative_keeps_null(spark):
    df = one_col(spark, [-1.0, 0.0, None], "v double")
    assert sorted(col_values(filters.filter_non_negative(df, "v"), F.col("v")), key=str) == [0.0, None]


def test_sum_by_null_keys_and_values(spark):
    df = spark.createDataFrame([("a", None), (None, 5.0)], "k string, v double")
    assert [tuple(r) for r in sum_by(df, "k", "v").collect()] == [("a", 0.0, 1)]
    got = {r["k"]: r["total"] for r in sum_by(df, "k", "v", keep_null_keys=True).collect()}
    assert got == {"a": 0.0, None: 5.0}


def test_unit_hash_is_uniform_and_stable(spark):
    df = spark.range(20000)
    u = df.select(S.unit_hash(42, "id").alias("u"))
    stats = u.agg(F.min("u"), F.max("u"), F.avg("u")).first()
    assert 0 <= stats[0] and stats[1] < 1 and abs(stats[2] - 0.5) < 0.01
    by_key = {r["id"]: r["u"] for r in df.select("id", S.unit_hash(42, "id").alias("u")).collect()}
    again = {r["id"]: r["u"] for r in df.repartition(7).select("id", S.unit_hash(42, "id").alias("u")).collect()}
    assert by_key == again
