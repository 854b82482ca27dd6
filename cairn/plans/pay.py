"""Comparable pay: published figures as yearly amounts, pay by industry, work type and skill, and estimates for postings without pay.

A posting's pay is the mean of its dollar figures, each brought to a year. Records that can't be
converted are set aside with the first reason that applies, so that nothing is lost silently.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.scalars import strip_text
from cairn.operators.metrics import regression_metrics
from cairn.operators.ml import save_run, split_random
from cairn.operators.tags import linked_names, pivot_mean, top_tag_list
from cairn.plans.postings import denormalize_postings, fit_pay_forest, load_postings_tables, posting_features
from cairn.session import cut_lineage, fresh_location
from cairn.sources.files import read_table, write_csv, write_parquet

# Pay periods in a year; an hourly year has 52 weeks of 40 hours.
PERIODS = {"HOURLY": 2080, "WEEKLY": 52, "BIWEEKLY": 26, "MONTHLY": 12, "YEARLY": 1}
# Skills that one premium model takes: the most columns of a regression that is solved exactly.
MOST_SKILLS = 4096
WORK_TYPES = ["full_time", "part_time", "contract", "temporary", "internship"]


def comparable_pay(salaries: DataFrame) -> DataFrame:
    """Every pay record with ``yearly_pay``, or with the ``reason`` why it has none.

    Pay is the middle of the lowest and highest figure, or the median figure where both are
    missing. Reasons, the first that applies: ``period`` (unknown), ``missing`` (no figure, or only one
    bound), ``not positive``, ``reversed`` (lowest above highest). Amounts stay in their currency.
    """
    low, high, median = (F.nanvl(F.col(c).cast("double"), F.lit(None)) for c in ("min_salary", "max_salary", "med_salary"))
    single = low.isNull() & high.isNull()
    pay = F.when(single, median).otherwise((low + high) / 2)
    period = F.upper(strip_text("pay_period"))
    reason = (
        F.when(period.isNull() | ~period.isin(list(PERIODS)), "period")
        .when(pay.isNull(), "missing")
        .when(F.when(single, median <= 0).otherwise((low <= 0) | (high <= 0)), "not positive")
        .when(low > high, "reversed")
    )
    factor = F.create_map(*(F.lit(x) for entry in PERIODS.items() for x in entry))[period]
    rows = salaries.withColumns({"reason": reason, "yearly_pay": F.when(reason.isNull(), pay * factor), "currency": F.upper(strip_text("currency"))})
    return rows.select("salary_id", "job_id", "compensation_type", "currency", "yearly_pay", "reason")


def write_comparable_pay(salaries: DataFrame, out_dir: str) -> DataFrame:
    """Write the whole records that have no yearly pay to a quarantine table, with their reasons; return the result for all."""
    pay = comparable_pay(salaries)
    refused = pay.where("reason IS NOT NULL").select("salary_id", "reason")
    write_parquet(salaries.join(refused, "salary_id"), f"{out_dir}/quarantine")
    return pay


def job_pay(salaries: DataFrame, currency: str = "USD") -> DataFrame:
    """``job_id`` and ``pay``, the mean yearly pay of its records in one currency, for jobs that have any."""
    known = comparable_pay(salaries).where((F.col("currency") == currency) & F.col("yearly_pay").isNotNull())
    return known.groupBy("job_id").agg(F.avg("yearly_pay").alias("pay"))


def pay_by_industry_and_work_type(tables: dict[str, DataFrame]) -> DataFrame:
    """Paid jobs and their mean pay per industry, over all and in one column per work type.

    A job counts once in each of its industries, however often it is posted or linked. Work
    types are read without regard to case and to what separates their words.
    """
    kind = F.regexp_replace(F.lower(strip_text("formatted_work_type")), r"[\s_-]+", "_")
    jobs = tables["postings"].select("job_id", kind.alias("work_type")).dropDuplicates(["job_id"]).join(job_pay(tables["salaries"]), "job_id")
    links = linked_names(tables["job_industries"], tables["industries"], "job_id", "industry_id", "industry_name", "industry")
    return pivot_mean(jobs.join(links, "job_id"), "industry", "work_type", "pay", WORK_TYPES, count="jobs", overall="all_types")


def skill_pay_premium(tables: dict[str, DataFrame]) -> DataFrame:
    """Per skill its paid jobs, their mean pay, and its ``premium``: what it adds to pay while a job's other skills stay the same.

    Every paid job is estimated as a common base plus the premiums of its skills. Base and premiums make the sum of
    squared errors plus that of squared premiums smallest, so that a skill with few jobs gets no wild premium.
    """
    jobs = tables["postings"].select("job_id").distinct().join(job_pay(tables["salaries"]), "job_id")
    links = linked_names(tables["job_skills"], tables["skills"], "job_id", "skill_id", "skill_name", "skill")
    skills = links.groupBy("job_id").agg(F.collect_list("skill").alias("skills"))
    jobs = cut_lineage(jobs.join(skills, "job_id", "left").select("pay", F.coalesce("skills", F.array().cast("array<string>")).alias("skills")))
    paid = cut_lineage(jobs.select("pay", F.explode("skills").alias("skill")).groupBy("skill").agg(F.count("*").alias("jobs"), F.avg("pay").alias("mean_pay")))
    n_skills = paid.count()
    if n_skills > MOST_SKILLS:
        raise ValueError(f"{n_skills} skills are more than {MOST_SKILLS}")
    if not n_skills:
        return paid.withColumn("premium", F.lit(0.0))
    vectors = CountVectorizer(inputCol="skills", outputCol="features", binary=True, vocabSize=MOST_SKILLS).fit(jobs)
    n, spread = jobs.agg(F.count("*"), F.stddev_pop("pay")).first()
    # The regression divides the mean squared error by 2 and the penalty by twice the label's deviation.
    ridge = LinearRegression(labelCol="pay", solver="normal", regParam=spread / n, standardization=False)
    premiums = ridge.fit(vectors.transform(jobs)).coefficients.toArray().tolist()
    learned = jobs.sparkSession.createDataFrame(list(zip(vectors.vocabulary, premiums)), "skill string, premium double")
    return paid.join(learned, "skill")


def latest_head_counts(counts: DataFrame) -> DataFrame:
    """Each company's latest known head count; of several at that time, the largest."""
    known = counts.where("employee_count IS NOT NULL").groupBy("company_id")
    return known.agg(F.max(F.struct("time_recorded", "employee_count")).alias("last")).select("company_id", "last.employee_count")


def estimate_unlisted_pay(tables: dict[str, DataFrame], trees: int = 300, depth: int = 10, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """``job_id`` and ``estimated_pay`` in dollars a year, for every posted job without comparable dollar pay.

    A regression forest learns from the jobs that have it, each once, by remote flag, head count, first
    industry and the 15 most frequent skills. A leaf predicts a mean, so no estimate leaves the range of known pay.
    With ``out_dir``, the model is saved there with a manifest, and the r2 and mean
    absolute error of a like forest on a fifth of the paid jobs, held out at random, as CSV.
    """
    tables = tables | {"postings": tables["postings"].dropDuplicates(["job_id"]), "employee_counts": latest_head_counts(tables["employee_counts"])}
    merged = denormalize_postings({name: table for name, table in tables.items() if name not in ("salaries", "companies")})
    merged = cut_lineage(merged.select("job_id", "remote_allowed", "employee_count", "skills", "industry_names"))
    skills = top_tag_list(merged, "skills", 15)
    jobs = cut_lineage(posting_features(merged, skills).join(job_pay(tables["salaries"]), "job_id", "left"))
    paid = jobs.where("pay IS NOT NULL")
    if paid.isEmpty():
        raise ValueError("No posting has pay to learn from")
    model, names = fit_pay_forest(paid, "pay", skills, trees, depth, seed)
    if out_dir:
        parts = cut_lineage(split_random(paid, "job_id", 0.2, seed, exact=True))
        tried, _ = fit_pay_forest(parts.where("part = 'train'"), "pay", skills, trees, depth, seed)
        held_out = tried.transform(parts.where("part = 'test'"))
        write_csv(regression_metrics(held_out, "pay", "prediction"), f"{out_dir}/holdout_metrics")
        save_run(model, {"features": names, "trees": trees, "depth": depth, "seed": seed}, out_dir)
    return model.transform(jobs.where("pay IS NULL")).select("job_id", F.col("prediction").alias("estimated_pay"))


def comparable_pay_query(spark: SparkSession, root: str) -> DataFrame:
    return write_comparable_pay(read_table(spark, root, "salaries"), fresh_location(spark, "comparable-pay"))


def pay_by_industry_and_work_type_query(spark: SparkSession, root: str) -> DataFrame:
    return pay_by_industry_and_work_type({t: read_table(spark, root, t) for t in ("postings", "salaries", "job_industries", "industries")})


def skill_pay_premium_query(spark: SparkSession, root: str) -> DataFrame:
    return skill_pay_premium({t: read_table(spark, root, t) for t in ("postings", "salaries", "job_skills", "skills")})


def estimate_unlisted_pay_query(spark: SparkSession, root: str) -> DataFrame:
    return estimate_unlisted_pay(load_postings_tables(spark, root), out_dir=fresh_location(spark, "unlisted-pay"))


# Reference SQL (DuckDB, tables as views under their names).

COMPARABLE_PAY_SQL = r"""
WITH s AS (
  SELECT salary_id, job_id, compensation_type, upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')) AS currency,
         upper(regexp_replace(pay_period, '^\s+|\s+$', '', 'g')) AS period,
         CASE WHEN NOT isnan(min_salary) THEN min_salary END AS lo, CASE WHEN NOT isnan(max_salary) THEN max_salary END AS hi,
         CASE WHEN NOT isnan(med_salary) THEN med_salary END AS med FROM salaries),
p AS (SELECT *, CASE WHEN lo IS NULL AND hi IS NULL THEN med ELSE (lo + hi) / 2 END AS pay,
             CASE period WHEN 'HOURLY' THEN 2080 WHEN 'WEEKLY' THEN 52 WHEN 'BIWEEKLY' THEN 26 WHEN 'MONTHLY' THEN 12 WHEN 'YEARLY' THEN 1 END AS times
      FROM s),
r AS (SELECT *, CASE WHEN times IS NULL THEN 'period' WHEN pay IS NULL THEN 'missing'
                     WHEN lo <= 0 OR hi <= 0 OR (lo IS NULL AND med <= 0) THEN 'not positive' WHEN lo > hi THEN 'reversed' END AS reason FROM p)
SELECT salary_id, job_id, compensation_type, currency, CASE WHEN reason IS NULL THEN pay * times END AS yearly_pay, reason FROM r
"""

JOB_PAY_SQL = f"SELECT job_id, avg(yearly_pay) AS pay FROM ({COMPARABLE_PAY_SQL}) WHERE currency = 'USD' AND yearly_pay IS NOT NULL GROUP BY job_id"

PAY_BY_INDUSTRY_AND_WORK_TYPE_SQL = rf"""
WITH pay AS ({JOB_PAY_SQL}),
jobs AS (SELECT DISTINCT job_id, regexp_replace(lower(trim(formatted_work_type)), '[\s_-]+', '_', 'g') AS kind FROM postings),
links AS (SELECT DISTINCT job_id, regexp_replace(industry_name, '^\s+|\s+$', '', 'g') AS industry
          FROM job_industries JOIN industries USING (industry_id) WHERE trim(industry_name) <> '')
SELECT industry, count(*) AS jobs, avg(pay) AS all_types, avg(pay) FILTER (kind = 'full_time') AS full_time,
       avg(pay) FILTER (kind = 'part_time') AS part_time, avg(pay) FILTER (kind = 'contract') AS contract,
       avg(pay) FILTER (kind = 'temporary') AS temporary, avg(pay) FILTER (kind = 'internship') AS internship
FROM jobs JOIN pay USING (job_id) JOIN links USING (job_id) GROUP BY industry
"""
