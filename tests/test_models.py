"""Model invariants on rows built here with a planted signal."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from cairn.plans import postings, survival

ORBITS = ["LEO", "GTO", "ISS", "SSO", "XO"]


def test_salary_model_beats_mean_on_planted_signal(spark):
    rnd = random.Random(9)
    post, sal, comp, counts, js, sk, ji, ind = [], [], [], [], [], [], [], []
    for j in range(400):
        remote = j % 2
        post.append((j, j % 20, "1" if remote else "0"))
        pay = 50000 + 40000 * remote + (30000 if j % 3 == 0 else 0) + rnd.gauss(0, 2000)
        sal.append((j, j, pay - 1000, pay + 1000))
        if j % 3 == 0:
            js.append((j, "PY"))
        ji.append((j, j % 4))
    comp = [(c, f"co{c}") for c in range(20)]
    counts = [(c, 10 * c) for c in range(20)]
    sk = [("PY", "Python")]
    ind = [(i, f"Industry {i}") for i in range(4)]
    tables = {
        "postings": spark.createDataFrame(post, "job_id long, company_id long, remote_allowed string"),
        "salaries": spark.createDataFrame(sal, "salary_id long, job_id long, min_salary double, max_salary double"),
        "companies": spark.createDataFrame(comp, "company_id long, name string"),
        "employee_counts": spark.createDataFrame(counts, "company_id long, employee_count long"),
        "job_skills": spark.createDataFrame(js, "job_id long, skill_id string"),
        "skills": spark.createDataFrame(sk, "skill_id string, skill_name string"),
        "job_industries": spark.createDataFrame(ji, "job_id long, industry_id long"),
        "industries": spark.createDataFrame(ind, "industry_id long, industry_name string"),
    }
    merged = postings.denormalize_postings(tables)
    report = {(r.kind, r.name): r.value for r in postings.salary_model(merged, trees=30, depth=8).collect()}
    assert report[("metric", "r2")] > 0.5
    imp = [v for (k, _), v in report.items() if k == "importance"]
    assert sum(imp) == pytest.approx(1.0)


def test_survival_model_scores_every_unlabelled_passenger(spark):
    rnd = random.Random(2)
    rows = []
    for k in range(500):
        sex = "female" if k % 2 else "male"
        survived = 1 if (sex == "female") != (rnd.random() < 0.1) else 0
        rows.append((k, k % 3 + 1, None if k % 5 == 0 else float(20 + k % 40), float(k % 50), sex,
                     "SCQ"[k % 3], "C1" if k % 9 == 0 else None, survived if k % 10 else None))
    df = spark.createDataFrame(rows, "passenger_id long, pclass int, age double, fare double, sex string, "
                                     "embarked string, cabin string, survived int")
    train = df.where(F.col("survived").isNotNull())
    unlabelled = df.where(F.col("survived").isNull()).drop("survived")
    preds, report = survival.survival_model(train, unlabelled, trees=20, depth=5)
    assert sorted(r.passenger_id for r in preds.collect()) == sorted(r.passenger_id for r in unlabelled.collect())
    accuracy = {r.model: r.f1 for r in report.where(F.col("label") == "accuracy").collect()}
    assert accuracy["logistic"] > 0.8 and accuracy["forest"] > 0.8
