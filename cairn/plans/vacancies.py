"""Hiring over time: vacancies advertised again, demand for skills by month, and one profile per employer.

A posting that was scraped twice counts once everywhere. Large employers and frequent skills are
first summed up per day or month, so that what is left of each is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions.scalars import strip_text, token_flag
from cairn.operators.aggregates import with_one_row
from cairn.operators.tags import linked_names
from cairn.plans.layoffs import COMPANY_LAYOFF_ROUNDS_SQL, company_layoff_rounds, load_harmonized
from cairn.plans.pay import JOB_PAY_SQL, job_pay, latest_head_counts
from cairn.session import cut_lineage
from cairn.sources.files import read_table


def reposted_vacancies(postings: DataFrame) -> DataFrame:
    """Vacancies with at least two postings: how many, from when to when, and the longest time between two of them.

    A vacancy is a company's title at a location, without regard to case and outer white space. ``longest_gap`` counts
    the days from one listing's day to the next one's.
    """
    texts = {name: F.lower(strip_text(name)) for name in ("title", "location")}
    once = postings.select("job_id", "company_id", *[text.alias(name) for name, text in texts.items()], "listed_time").dropDuplicates(["job_id"])
    vacancy = ["company_id", "title", "location"]
    days = (
        once.where("company_id IS NOT NULL AND title != '' AND location != ''")
        .groupBy(*vacancy, F.to_date("listed_time").alias("day"))
        .agg(F.count("*").alias("postings"), F.min("listed_time").alias("first"), F.max("listed_time").alias("last"))
    )
    grouped = days.groupBy(*vacancy).agg(
        F.sum("postings").alias("postings"),
        F.min("first").alias("first_listed"),
        F.max("last").alias("last_listed"),
        F.array_sort(F.collect_list(F.unix_date("day"))).alias("days"),
    )
    gaps = F.zip_with(F.slice("days", 2, F.size("days")), "days", lambda later, earlier: later - earlier)
    longest = F.coalesce(F.array_max(gaps), F.lit(0)).alias("longest_gap")
    return grouped.where("postings > 1").select(*vacancy, "postings", "first_listed", "last_listed", longest)


def skill_demand_trend(tables: dict[str, DataFrame]) -> DataFrame:
    """For every skill and calendar month the postings that ask for it, their share in percent, and its change.

    Months run from the first to the last with a posting, also where nobody asks for the skill. ``share`` is null in
    a month without postings, and ``change`` where this month or the one before has no share.
    """
    month = F.trunc("listed_time", "month").alias("month")
    jobs = tables["postings"].select("job_id", month).dropDuplicates(["job_id"])
    links = linked_names(tables["job_skills"], tables["skills"], "job_id", "skill_id", "skill_name", "skill")
    asked = cut_lineage(jobs.join(links, "job_id").groupBy("skill", "month").agg(F.count("*").alias("postings")))
    listed = cut_lineage(jobs.groupBy("month").agg(F.count("*").alias("listed")))
    every_month = F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month")
    span = listed.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    grid = with_one_row(asked.select("skill").distinct(), span).select("skill", every_month)
    shares = (
        grid.join(asked, ["skill", "month"], "left")
        .join(listed, "month", "left")
        .select("skill", "month", F.coalesce("postings", F.lit(0)).alias("postings"), "listed")
        .withColumn("share", 100.0 * F.col("postings") / F.col("listed"))
    )
    before = F.lag("share").over(Window.partitionBy("skill").orderBy("month"))
    return shares.select("skill", "month", "postings", "share", F.round(F.col("share") - before, 4).alias("change"))


def employer_profiles(tables: dict[str, DataFrame], layoffs: DataFrame) -> DataFrame:
    """One row per company: postings, remote ones, mean pay, head count, layoffs, and postings since the last layoff.

    ``layoffs`` is a harmonized layoff table. It knows companies by name only, so that companies of one name share
    its figures. Pay is the mean over postings with comparable dollar pay.
    """
    rounds = company_layoff_rounds(layoffs).groupBy(F.col("company").alias("key"))
    last = rounds.agg(F.max(F.struct("day", "running_total")).alias("last")).select("key", "last.*")
    companies = tables["companies"].select("company_id", strip_text("name").alias("name"))
    companies = companies.join(last, F.lower("name") == F.col("key"), "left").join(latest_head_counts(tables["employee_counts"]), "company_id", "left")

    postings = tables["postings"]
    remote = token_flag("remote_allowed", postings.schema["remote_allowed"].dataType)
    once = postings.select("job_id", "company_id", remote.alias("remote"), F.to_date("listed_time").alias("listed")).dropDuplicates(["job_id"])
    days = (
        once.join(job_pay(tables["salaries"]), "job_id", "left")
        .groupBy("company_id", "listed")
        .agg(F.count("*").alias("n"), F.count_if("remote").alias("remote"), F.sum("pay").alias("pay"), F.count("pay").alias("paid"))
    )
    hired = (
        days.join(companies.select("company_id", F.col("day").alias("last_layoff")), "company_id")
        .groupBy("company_id")
        .agg(
            F.sum("n").alias("postings"),
            F.sum("remote").alias("remote_postings"),
            F.try_divide(F.sum("pay"), F.sum("paid")).alias("mean_pay"),
            F.sum(F.when(F.col("listed") > F.col("last_layoff"), F.col("n"))).alias("since"),
        )
    )
    none = F.lit(0)
    return companies.join(hired, "company_id", "left").select(
        "company_id",
        "name",
        F.coalesce("postings", none).alias("postings"),
        F.coalesce("remote_postings", none).alias("remote_postings"),
        "mean_pay",
        "employee_count",
        F.coalesce("running_total", F.lit(0.0)).alias("laid_off"),
        F.col("day").alias("last_layoff"),
        F.when(F.col("day").isNotNull(), F.coalesce("since", none)).alias("postings_since"),
    )


def reposted_vacancies_query(spark: SparkSession, root: str) -> DataFrame:
    return reposted_vacancies(read_table(spark, root, "postings"))


def skill_demand_trend_query(spark: SparkSession, root: str) -> DataFrame:
    return skill_demand_trend({t: read_table(spark, root, t) for t in ("postings", "job_skills", "skills")})


def employer_profiles_query(spark: SparkSession, root: str) -> DataFrame:
    tables = {t: read_table(spark, root, t) for t in ("companies", "postings", "salaries", "employee_counts")}
    return employer_profiles(tables, load_harmonized(spark, root))


# Reference SQL (DuckDB, tables as views under their names).

REPOSTED_VACANCIES_SQL = r"""
WITH once AS (
  SELECT DISTINCT job_id, company_id, lower(regexp_replace(title, '^\s+|\s+$', '', 'g')) AS title,
         lower(regexp_replace(location, '^\s+|\s+$', '', 'g')) AS location, listed_time FROM postings),
gaps AS (SELECT *, CAST(listed_time AS DATE) - lag(CAST(listed_time AS DATE)) OVER (PARTITION BY company_id, title, location ORDER BY listed_time) AS gap
         FROM once WHERE company_id IS NOT NULL AND title <> '' AND location <> '')
SELECT company_id, title, location, count(*) AS postings, min(listed_time) AS first_listed, max(listed_time) AS last_listed, max(gap) AS longest_gap
FROM gaps GROUP BY ALL HAVING count(*) > 1
"""

SKILL_DEMAND_TREND_SQL = r"""
WITH jobs AS (SELECT DISTINCT job_id, CAST(date_trunc('month', listed_time) AS DATE) AS month FROM postings),
links AS (SELECT DISTINCT job_id, regexp_replace(skill_name, '^\s+|\s+$', '', 'g') AS skill FROM job_skills JOIN skills USING (skill_id) WHERE trim(skill_name) <> ''),
asked AS (SELECT skill, month, count(*) AS postings FROM jobs JOIN links USING (job_id) GROUP BY ALL),
listed AS (SELECT month, count(*) AS listed FROM jobs GROUP BY month),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM jobs),
shares AS (SELECT skill, month, coalesce(postings, 0) AS postings, 100.0 * coalesce(postings, 0) / listed AS share
           FROM (SELECT DISTINCT skill FROM asked) CROSS JOIN months LEFT JOIN asked USING (skill, month) LEFT JOIN listed USING (month))
SELECT *, round(share - lag(share) OVER (PARTITION BY skill ORDER BY month), 4) AS change FROM shares
"""

EMPLOYER_PROFILES_SQL = rf"""
WITH last AS (SELECT company, max(day) AS last_layoff, arg_max(running_total, day) AS laid_off FROM ({COMPANY_LAYOFF_ROUNDS_SQL}) GROUP BY company),
heads AS (SELECT company_id, max(employee_count) AS employee_count FROM employee_counts e WHERE employee_count IS NOT NULL AND time_recorded = (
            SELECT max(time_recorded) FROM employee_counts f WHERE f.company_id = e.company_id AND f.employee_count IS NOT NULL) GROUP BY company_id),
jobs AS (SELECT DISTINCT job_id, company_id, CAST(listed_time AS DATE) AS listed,
                coalesce(lower(remote_allowed) IN ('true', 't', 'yes', 'y', 'remote') OR TRY_CAST(remote_allowed AS DOUBLE) = 1, false) AS remote FROM postings),
c AS (SELECT company_id, regexp_replace(name, '^\s+|\s+$', '', 'g') AS name FROM companies)
SELECT company_id, c.name, count(job_id) AS postings, count(*) FILTER (remote) AS remote_postings, avg(pay) AS mean_pay, any_value(employee_count) AS employee_count,
       coalesce(any_value(laid_off), 0) AS laid_off, any_value(last_layoff) AS last_layoff,
       CASE WHEN any_value(last_layoff) IS NOT NULL THEN count(*) FILTER (listed > last_layoff) END AS postings_since
FROM c LEFT JOIN jobs USING (company_id) LEFT JOIN ({JOB_PAY_SQL}) USING (job_id) LEFT JOIN heads USING (company_id) LEFT JOIN last ON last.company = lower(c.name)
GROUP BY company_id, c.name
"""
