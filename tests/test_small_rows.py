"""Edge cases of the jobs on rows built here, including odd rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cairn.plans import postings, survey


def star(spark, post, js, sk, counts=()):
    return {
        "postings": spark.createDataFrame(post, "job_id long, company_id long, remote_allowed string"),
        "salaries": spark.createDataFrame([], "salary_id long, job_id long, min_salary double, max_salary double"),
        "companies": spark.createDataFrame([(7, "Acme", "desc")], "company_id long, name string, description string"),
        "employee_counts": spark.createDataFrame(list(counts), "company_id long, employee_count long"),
        "job_skills": spark.createDataFrame(js, "job_id long, skill_id string"),
        "skills": spark.createDataFrame(sk, "skill_id string, skill_name string"),
        "job_industries": spark.createDataFrame([], "job_id long, industry_id long"),
        "industries": spark.createDataFrame([], "industry_id long, industry_name string"),
    }


def test_tags_sorted_distinct_empty_and_missing(spark):
    post = [(1, 7, "Remote"), (2, 7, " yes"), (3, None, None)]
    js = [(1, "S"), (1, "G"), (1, "S"), (2, "XTRA")]
    sk = [("S", "SQL"), ("G", "Go")]
    merged = postings.denormalize_postings(star(spark, post, js, sk))
    got = {r.job_id: (r.skills, r.remote_allowed, r.description_company) for r in merged.collect()}
    assert got == {1: ("Go|SQL", True, "desc"), 2: ("", False, "desc"), 3: (None, False, None)}


def test_head_count_snapshots_multiply_rows(spark):
    merged = postings.denormalize_postings(star(spark, [(1, 7, None)], [], [], counts=[(7, 10), (7, 12)]))
    assert sorted(r.employee_count for r in merged.collect()) == [10.0, 12.0]


def test_skill_flags_are_exact_tokens(spark):
    merged = spark.createDataFrame(
        [(1, 100.0, "C", None, False, None), (2, 100.0, "C++", "A", True, 5.0), (3, 100.0, "C++|C", "A", False, 1.0)],
        "job_id long, median_salary double, skills string, industry_names string, remote_allowed boolean, "
        "employee_count double")
    flags = {r.job_id: (r.skill_flags, r.first_industry, r.remote, r.employee_count)
             for r in postings.salary_model_features(merged, 2).collect()}
    top = [r.skill for r in postings.top_skills(merged, 2).orderBy("rank").collect()]
    assert top == ["C", "C++"]
    assert flags == {1: ([1, 0], "Unknown", 0, 0.0), 2: ([0, 1], "A", 1, 5.0), 3: ([1, 1], "A", 0, 1.0)}


def test_industry_shares_keep_a_real_other_apart(spark):
    rows = [(i, f"I{i % 17}|Other") for i in range(200)]
    merged = spark.createDataFrame(rows, "job_id long, industry_names string")
    shares = postings.industry_shares(merged, n=15).collect()
    assert sum(r.share for r in shares) == pytest.approx(100.0)
    assert [r.label for r in shares if r.is_other] == ["Other"]
    assert any(r.label == "Other" and not r.is_other for r in shares)


def survey_rows(spark, balances, days=None, jobs=None, marital=None):
    n = len(balances)
    days = days or [1.0] * n
    jobs = jobs or ["a"] * n
    marital = marital or ["0"] * n
    rows = [(i, balances[i], days[i], float(i % 24), jobs[i], marital[i], "yes" if balances[i] > 60 else "no")
            for i in range(n)]
    return spark.createDataFrame(rows, "event_id long, balance double, day double, hour double, job string, "
                                       "marital string, y string")


def test_outliers_move_to_q3_then_scale(spark):
    raw = survey_rows(spark, [-100.0, 1.0, 2.0, 3.0, 100.0], days=[5.0] * 5)
    prepared = {r.event_id: (r.balance, r.day) for r in survey.prepare_survey(raw).collect()}
    # Balances become 3, 1, 2, 3, 3 and then scale over [1, 3]; a constant day scales to NULL.
    assert prepared == {0: (1.0, None), 1: (0.0, None), 2: (0.5, None), 3: (1.0, None), 4: (1.0, None)}


def test_prepare_survey_drops_and_imputes(spark):
    raw = survey_rows(spark, [1.0, 2.0, 3.0, 4.0, 5.0], days=[None, 1.0, 2.0, 3.0, 4.0],
                      jobs=["x", "unknown", "b", "b", "a"], marital=["0", "1", "", "1", "2"])
    prepared = {r.event_id: r.job for r in survey.prepare_survey(raw).collect()}
    assert prepared == {1: "b", 3: "b", 4: "a"}


def test_impute_job_shares_follow_observed_shares(spark):
    n = 20000
    jobs = ["unknown" if i % 2 == 0 else ("a" if i % 8 in (1, 3, 5) else "b") for i in range(n)]
    raw = survey_rows(spark, [1.0] * n, jobs=jobs)
    out = survey.impute_job_shares(raw)
    imputed = out.where(F.col("imputed"))
    m = imputed.count()
    share_a = imputed.where(F.col("job") == "a").count() / m
    assert m == n // 2
    assert abs(share_a - 0.75) <= 4 * (0.75 * 0.25 / m) ** 0.5 + 0.01
