import os

import pytest

from cairn.plans import postings
from tests.oracle import assert_matches

CASES = [
    ("denormalize_postings_query", "DENORMALIZED_POSTINGS_SQL"),
    ("top_skills_query", "TOP_SKILLS_SQL"),
    ("top_paying_skills_query", "TOP_PAYING_SKILLS_SQL"),
    ("industry_shares_query", "INDUSTRY_SHARES_SQL"),
    ("skill_industry_salary_query", "SKILL_INDUSTRY_SALARY_SQL"),
    ("industry_salary_spread_query", "INDUSTRY_SALARY_SPREAD_SQL"),
    ("postings_duplicate_count_query", "POSTINGS_DUPLICATE_COUNT_SQL"),
    ("work_type_frequency_query", "WORK_TYPE_FREQUENCY_SQL"),
    ("salary_summary_query", "SALARY_SUMMARY_SQL"),
    ("top_hiring_companies_query", "TOP_HIRING_COMPANIES_SQL"),
    ("postings_missing_profile_query", "POSTINGS_MISSING_PROFILE_SQL"),
    ("audit_postings_links_query", "AUDIT_POSTINGS_LINKS_SQL"),
]


@pytest.mark.parametrize("query,sql", CASES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_postings_queries_match_reference_sql(spark, data_root, query, sql, scale):
    root = os.path.join(data_root, scale)
    assert_matches(getattr(postings, query)(spark, root), getattr(postings, sql), root)


def test_missing_side_tables_count_as_empty(spark, sf_small, scratch_dir):
    for table in ("postings", "companies", "job_skills"):
        os.symlink(os.path.join(sf_small, f"{table}.parquet"), os.path.join(scratch_dir, f"{table}.parquet"))
    found = {r["link"]: r for r in postings.audit_postings_links_query(spark, scratch_dir).collect()}
    assert len(found) == 7
    assert found["salaries.job_id"]["rows"] == 0 and found["salaries.job_id"]["unused_keys"] > 0
    skills = found["job_skills.skill_id"]
    assert skills["rows"] - skills["null_rows"] == skills["unmatched_rows"] > 0 and skills["unused_keys"] == 0
    merged = postings.denormalize_postings_query(spark, scratch_dir)
    assert merged.count() > 0 and merged.where("employee_count IS NOT NULL OR median_salary IS NOT NULL").isEmpty()
