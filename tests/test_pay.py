import os

import numpy as np
import pytest

from cairn.plans import pay
from tests.oracle import assert_matches

SALARIES = "salary_id bigint, job_id bigint, min_salary double, med_salary double, max_salary double, pay_period string, currency string, compensation_type string"


@pytest.mark.parametrize("query,sql", [
    ("comparable_pay_query", "COMPARABLE_PAY_SQL"), ("pay_by_industry_and_work_type_query", "PAY_BY_INDUSTRY_AND_WORK_TYPE_SQL")])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pay_queries_match_reference_sql(spark, data_root, query, sql, scale):
    root = os.path.join(data_root, scale)
    assert_matches(getattr(pay, query)(spark, root), getattr(pay, sql), root)


def test_every_record_has_yearly_pay_or_a_reason(spark, scratch_dir):
    nan = float("nan")
    rows = [
        (1, 1, 10.0, None, 20.0, " hourly", " usd", "x"), (2, 1, None, 100.0, nan, "WEEKLY", "USD", "x"), (3, 1, 1.0, 5.0, None, "YEARLY", "USD", "x"),
        (4, 1, 1.0, 5.0, 3.0, "DAILY", "USD", "x"), (5, 1, 9.0, None, 3.0, "YEARLY", "USD", "x"), (6, 1, 0.0, None, 3.0, "YEARLY", "USD", "x"),
        (7, 1, None, -1.0, None, "YEARLY", "USD", "x"), (8, 1, None, None, None, None, "USD", "x"),
    ]
    found = {r.salary_id: (r.yearly_pay, r.reason) for r in pay.write_comparable_pay(spark.createDataFrame(rows, SALARIES), scratch_dir).collect()}
    assert found == {
        1: (15.0 * 2080, None), 2: (5200.0, None), 3: (None, "missing"), 4: (None, "period"), 5: (None, "reversed"),
        6: (None, "not positive"), 7: (None, "not positive"), 8: (None, "period"),
    }
    aside = spark.read.parquet(f"{scratch_dir}/quarantine")
    assert aside.count() == 6 and set(rows_columns(SALARIES)) < set(aside.columns)


def rows_columns(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def test_estimates_follow_pay_that_depends_on_skills(spark, scratch_dir):
    n = 400
    # Every other job is paid by its skill and first industry; job 0 is posted twice.
    tables = {
        "postings": spark.createDataFrame([(i, i % 7, "1") for i in [0, *range(n)]], "job_id bigint, company_id bigint, remote_allowed string"),
        "companies": None,
        "employee_counts": spark.createDataFrame([(1, 50, 1), (1, None, 2), (1, 70, 0)], "company_id bigint, employee_count bigint, time_recorded bigint"),
        "job_skills": spark.createDataFrame([(i, "ab"[i // 2 % 2]) for i in range(n)], "job_id bigint, skill_id string"),
        "skills": spark.createDataFrame([("a", "Sewing"), ("b", "Welding")], "skill_id string, skill_name string"),
        "job_industries": spark.createDataFrame([(i, i // 4 % 3) for i in range(n)], "job_id bigint, industry_id bigint"),
        "industries": spark.createDataFrame([(i, f"Industry {i}") for i in range(3)], "industry_id bigint, industry_name string"),
        "salaries": spark.createDataFrame(
            [(i, i, None, 1000.0 * (30 + 20 * (i // 2 % 2) + 5 * (i // 4 % 3)), None, "YEARLY", "USD", "x") for i in range(0, n, 2)], SALARIES),
    }
    found = pay.estimate_unlisted_pay(tables, trees=20, depth=6, out_dir=scratch_dir).collect()
    assert sorted(r.job_id for r in found) == list(range(1, n, 2))
    assert all(30_000 <= r.estimated_pay <= 60_000 for r in found)
    assert all(abs(r.estimated_pay - 1000.0 * (30 + 20 * (r.job_id // 2 % 2) + 5 * (r.job_id // 4 % 3))) < 3000 for r in found)
    metrics = {r.metric: float(r.value) for r in spark.read.option("header", True).csv(f"{scratch_dir}/holdout_metrics").collect()}
    assert metrics["r2"] > 0.9 and metrics["n"] == n // 2 // 5
    assert os.path.isdir(f"{scratch_dir}/model") and os.path.isdir(f"{scratch_dir}/manifest")


def test_premiums_solve_the_penalized_regression(spark, sf_small):
    found = {r.skill: r for r in pay.skill_pay_premium_query(spark, sf_small).collect()}
    jobs = dict(pay.job_pay(spark.read.parquet(f"{sf_small}/salaries.parquet")).collect())
    posted = {r[0] for r in spark.read.parquet(f"{sf_small}/postings.parquet").select("job_id").collect()}
    names = {r.skill_id: r.skill_name.strip() for r in spark.read.parquet(f"{sf_small}/skills.parquet").collect()}
    links = {(r.job_id, names[r.skill_id]) for r in spark.read.parquet(f"{sf_small}/job_skills.parquet").collect() if r.skill_id in names}
    paid, skills = sorted(jobs.keys() & posted), sorted({s for j, s in links if j in jobs and j in posted})
    held = np.array([[(j, s) in links for s in skills] for j in paid], float)
    y = np.array([jobs[j] for j in paid])
    # The base has no penalty, so it drops out when columns and pay are centred.
    x = held - held.mean(0)
    premiums = np.linalg.solve(x.T @ x + np.eye(len(skills)), x.T @ (y - y.mean()))
    assert sorted(found) == skills
    assert [found[s].premium for s in skills] == pytest.approx(premiums.tolist(), rel=1e-6, abs=1e-3)
    assert [found[s].jobs for s in skills] == held.sum(0).tolist()
    assert [found[s].mean_pay for s in skills] == pytest.approx((y @ held / held.sum(0)).tolist())
