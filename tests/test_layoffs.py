import os

import pytest

from cairn.plans import layoffs
from tests.oracle import assert_matches

CASES = [
    ("harmonize_layoffs_query", "HARMONIZED_LAYOFFS_SQL"),
    ("layoffs_by_industry_query", "LAYOFFS_BY_INDUSTRY_SQL"),
    ("monthly_layoffs_query", "MONTHLY_LAYOFFS_SQL"),
    ("layoffs_by_year_query", "LAYOFFS_BY_YEAR_SQL"),
    ("layoff_dashboard_slice_query", "LAYOFF_DASHBOARD_SLICE_SQL"),
    ("funds_vs_layoffs_points_query", "FUNDS_VS_LAYOFFS_POINTS_SQL"),
    ("layoff_filter_options_query", "LAYOFF_FILTER_OPTIONS_SQL"),
    ("layoff_correlation_matrix_query", "LAYOFF_CORRELATION_MATRIX_SQL"),
    ("layoff_insights_query", "LAYOFF_INSIGHTS_SQL"),
    ("company_layoff_rounds_query", "COMPANY_LAYOFF_ROUNDS_SQL"),
    ("layoff_rejects_query", "LAYOFF_REJECTS_SQL"),
]


@pytest.mark.parametrize("query,sql", CASES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_layoff_queries_match_reference_sql(spark, data_root, query, sql, scale):
    root = os.path.join(data_root, scale)
    if not os.path.isdir(root):
        pytest.skip(f"{root} missing")
    assert_matches(getattr(layoffs, query)(spark, root), getattr(layoffs, sql), root)


def test_rejects_name_every_reason_and_set_whole_rows_aside(spark, scratch_dir):
    rows = [
        ("a", " -5 ", "2021-01-02", float("nan")),
        ("b", "unknown", "1/2/2019", 1.0),
        ("c", "7", " TBD ", None),
        ("d", "7", "2021-01-02", -1.0),
        ("e", None, None, 2.0),
    ]
    df = spark.createDataFrame(rows, "`Company Name` string, laid_off string, layoff_date string, funds_raised_usd_m double")
    found = {(r.field, r.reason, r.value): (r.rows, r.drops_row) for r in layoffs.layoff_rejects(df, scratch_dir).collect()}
    assert found == {
        ("laid_off", "negative", "-5"): (1, True),
        ("laid_off", "unreadable", "unknown"): (1, False),
        ("laid_off", "missing", None): (1, False),
        ("layoff_date", "range", "1/2/2019"): (1, True),
        ("layoff_date", "unreadable", "TBD"): (1, True),
        ("layoff_date", "missing", None): (1, True),
        ("funds_raised_usd_m", "missing", None): (2, False),
    }
    aside = spark.read.parquet(f"{scratch_dir}/quarantine")
    assert sorted(r.company_name for r in aside.collect()) == ["a", "b", "c", "e"]


def test_rounds_count_days_and_sum_up(spark):
    rows = [("Ab", "2021-01-05", 3.0), ("aB", "2021-01-05", 3.0), ("ab", "2021-01-05", 4.0), ("ab", "2021-03-01", None), (" ", "2021-01-01", 1.0)]
    h = spark.createDataFrame(rows, "company string, day string, total_laid_off double").selectExpr("company", "to_timestamp(day) AS date", "total_laid_off")
    found = [tuple(r)[2:] for r in layoffs.company_layoff_rounds(h).orderBy("day").collect()]
    assert found == [(1, 7.0, None, 7.0), (2, 0.0, 55, 7.0)]


def test_the_first_date_column_with_values_is_taken(spark):
    df = spark.createDataFrame([(None, "2021-01-02", "a")], "date string, layoff_date string, company string")
    assert layoffs.harmonize_layoffs(df).first()["year"] == 2021
