import datetime as dt
import os

import pytest

from cairn.plans import vacancies
from tests.oracle import assert_matches


@pytest.mark.parametrize("name", ["reposted_vacancies", "skill_demand_trend", "employer_profiles"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_vacancy_queries_match_reference_sql(spark, data_root, name, scale):
    root = os.path.join(data_root, scale)
    assert_matches(getattr(vacancies, f"{name}_query")(spark, root), getattr(vacancies, f"{name.upper()}_SQL"), root)


def test_a_vacancy_is_known_by_company_title_and_place(spark):
    day = lambda d, hour=0: dt.datetime(2024, 1, d, hour)
    rows = [
        (1, 7, " Cook", "Rome ", day(1, 23)), (1, 7, " Cook", "Rome ", day(1, 23)), (2, 7, "COOK", "rome", day(2, 1)), (3, 7, "cook", "Rome", day(9)),
        (4, 7, "Cóok", "Rome", day(9)), (5, 8, "Cook", "Rome", day(9)), (6, None, "Cook", "Rome", day(1)), (7, None, "Cook", "Rome", day(9)),
        (8, 9, " ", "Rome", day(1)), (9, 9, " ", "Rome", day(2)), (10, 9, "Cook", "Bari", day(3, 1)), (11, 9, "Cook", "Bari", day(3, 2)),
    ]
    postings = spark.createDataFrame(rows, "job_id bigint, company_id bigint, title string, location string, listed_time timestamp")
    found = {tuple(r) for r in vacancies.reposted_vacancies(postings).collect()}
    assert found == {(7, "cook", "rome", 3, day(1, 23), day(9), 7), (9, "cook", "bari", 2, day(3, 1), day(3, 2), 0)}


def test_months_without_postings_have_no_share(spark):
    tables = {
        "postings": spark.createDataFrame(
            [(1, dt.datetime(2024, 1, 5)), (1, dt.datetime(2024, 1, 5)), (2, dt.datetime(2024, 1, 6)), (3, dt.datetime(2024, 3, 1)), (4, dt.datetime(2024, 4, 1))],
            "job_id bigint, listed_time timestamp"),
        "job_skills": spark.createDataFrame([(1, "a"), (1, "a"), (3, "a"), (99, "a"), (3, "A")], "job_id bigint, skill_id string"),
        "skills": spark.createDataFrame([("a", " Sewing "), ("b", "Welding")], "skill_id string, skill_name string"),
    }
    found = [tuple(r)[2:] for r in vacancies.skill_demand_trend(tables).orderBy("month").collect()]
    assert found == [(1, 50.0, None), (0, None, None), (1, 100.0, None), (0, 0.0, -100.0)]
