"""Job postings: denormalize the postings star, then analyze pay by skill and industry.

``denormalize_postings`` joins the postings fact table to salaries, companies and
head-count snapshots (left joins, every match a row), and to each job's skill and
industry names collapsed into sorted, pipe-joined tags. The analytics read the
merged rows: tag counts, best-paid skills, salary spread per industry, industry
shares, skill-by-industry means, a size-against-pay scatter, and the salary model's
feature rows.

Scale notes. Tags are collapsed per job (``collect_set`` over a job's bridge rows,
bounded by the catalog of skills and industries) before they meet the fact
table, so the bridges never multiply postings. Side tables are joined on their
keys with Spark choosing broadcast or sort-merge by size. Companies and head counts
are joined with each other first, so postings meet them in a single join: a company
holding a large share of postings is a skewed key, which adaptive execution splits
in a single join but not in two chained ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.scalars import first_token, split_tokens, to_numeric, token_flag
from cairn.operators.cleaning import multi_hot
from cairn.operators.joins import audit_links
from cairn.operators.ordering import scatter_points
from cairn.operators.aggregates import frequency_table, number_rows, with_one_row
from cairn.operators.ranking import exact_quantiles, null_safe_join, quantiles_from_counts, value_counts
from cairn.operators.schema import alias_columns, resolve_aliases
from cairn.operators.tags import (
    SEP, explode_tags, mean_by_tag, share_with_other, tag_pair_means, top_tag_list, top_tags,
)
from cairn.session import cut_lineage
from cairn.sources.files import find_table, read_table, write_csv, write_parquet

# Key and value aliases per table, in priority order.
ALIASES = {
    "postings": {"job_id": ["job_id", "id", "jobId"], "company_id": ["company_id", "companyId"],
                 "remote_allowed": ["remote_allowed", "is_remote", "remote"]},
    "salaries": {"job_id": ["job_id", "jobId", "id"]},
    "companies": {"company_id": ["company_id", "id", "companyId"]},
    "employee_counts": {"company_id": ["company_id", "companyId", "id"],
                        "employee_count": ["employee_count", "employees", "count"]},
    "job_skills": {"job_id": ["job_id", "jobId", "job"], "skill_id": ["skill_id", "skillId", "skill"]},
    "skills": {"skill_id": ["skill_id", "id", "skillId"], "skill_name": ["skill_name", "name", "skill"]},
    "job_industries": {"job_id": ["job_id", "jobId", "job"],
                       "industry_id": ["industry_id", "industryId", "industry"]},
    "industries": {"industry_id": ["industry_id", "id", "industryId"],
                   "industry_name": ["industry_name", "name", "industry"]},
}
TABLES = list(ALIASES)

# Salary column aliases: an existing median, else a min/max pair, else one pay figure.
PAY_ALIASES = {
    "median": ["median_salary", "salary_median"],
    "low": ["salary_min", "min_salary", "compensation_min", "min", "salary_minimum"],
    "high": ["salary_max", "max_salary", "compensation_max", "max", "salary_maximum"],
    "single": ["salary", "compensation", "pay"],
}

# Columns moved to the front of the merged table.
FRONT = ["job_id", "company_id", "median_salary", "remote_allowed", "employee_count", "skills", "industry_names"]



# Table, key column, and the table that owns the key.
LINKS = [
    ("salaries", "job_id", "postings"),
    ("job_skills", "job_id", "postings"),
    ("job_industries", "job_id", "postings"),
    ("postings", "company_id", "companies"),
    ("employee_counts", "company_id", "companies"),
    ("job_skills", "skill_id", "skills"),
    ("job_industries", "industry_id", "industries"),
]


def load_postings_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The postings and those of their seven side tables that exist, by name, with key columns under standard names."""
    found = {t: find_table(spark, root, t) if t != "postings" else read_table(spark, root, t) for t in TABLES}
    return {t: resolve_aliases(table, ALIASES[t]) for t, table in found.items() if table is not None}


def range_midpoint(df: DataFrame) -> Column | None:
    """``median_salary`` chosen by schema: an existing median column; else (min + max) / 2,
    NULL when either bound is missing; else a single pay column; else None."""
    columns = alias_columns(df.columns, PAY_ALIASES)
    pay = {name: to_numeric(F.col(column), df.schema[column].dataType) for name, column in columns.items()}
    if "median" not in pay and {"low", "high"} <= pay.keys():
        return (pay["low"] + pay["high"]) / 2
    return pay.get("median", pay.get("single"))


def collect_tags(bridge: DataFrame, dim: DataFrame, key: str, dim_key: str, name: str, out: str) -> DataFrame:
    """Per ``key``: the distinct non-null names reached through the bridge by exact key
    match, sorted by code point and joined with '|'. A key with bridge rows but no
    name gets ''; keys without bridge rows are absent (NULL after a left join)."""
    names = dim.select(F.col(dim_key).alias("__dk"), F.col(name).alias("__name"))
    linked = bridge.select(key, F.col(dim_key).alias("__bk")).join(
        names, F.col("__bk") == F.col("__dk"), "left")
    return linked.groupBy(key).agg(
        F.array_join(F.array_sort(F.collect_set("__name")), SEP).alias(out))


def denormalize_postings(tables: dict[str, DataFrame]) -> DataFrame:
    """One wide row per (posting row, salary match, company match, head-count match).

    Flags are normalized (``remote_allowed`` boolean), pay gets ``median_salary``,
    the company's description becomes ``description_company``, and seven columns
    move to the front. Absent side tables are skipped.
    """
    postings = tables["postings"]
    types = {f.name: f.dataType for f in postings.schema.fields}
    df = postings.withColumn("remote_allowed", token_flag(F.col("remote_allowed"), types.get("remote_allowed"))) \
        if "remote_allowed" in postings.columns else postings.withColumn("remote_allowed", F.lit(False))

    salaries = tables.get("salaries")
    if salaries is not None:
        mid = range_midpoint(salaries)
        if mid is not None:
            salaries = salaries.withColumn("median_salary", mid)
        df = df.join(salaries, "job_id", "left")

    companies = tables.get("companies")
    if companies is not None:
        if "description" in companies.columns:
            companies = companies.withColumnRenamed("description", "description_company")
        clash = (set(companies.columns) & set(df.columns)) - {"company_id"}
        companies = companies.select(*[F.col(c).alias(c + "_company") if c in clash else F.col(c)
                                       for c in companies.columns])

    counts = tables.get("employee_counts")
    has_counts = counts is not None and "employee_count" in counts.columns
    employers = companies
    if has_counts:
        counts = counts.select("company_id", F.col("employee_count").cast("double").alias("employee_count"))
        employers = counts if companies is None else companies.join(counts, "company_id", "full")
    if employers is not None:
        df = df.join(employers, "company_id", "left")
    if not has_counts:
        df = df.withColumn("employee_count", F.lit(None).cast("double"))

    if tables.get("job_skills") is not None and tables.get("skills") is not None:
        df = df.join(collect_tags(tables["job_skills"], tables["skills"], "job_id", "skill_id", "skill_name",
                                  "skills"), "job_id", "left")
    else:
        df = df.withColumn("skills", F.lit(None).cast("string"))
    if tables.get("job_industries") is not None and tables.get("industries") is not None:
        df = df.join(collect_tags(tables["job_industries"], tables["industries"], "job_id", "industry_id",
                                  "industry_name", "industry_names"), "job_id", "left")
    else:
        df = df.withColumn("industry_names", F.lit(None).cast("string"))

    if "median_salary" not in df.columns:
        df = df.withColumn("median_salary", F.lit(None).cast("double"))
    head = [c for c in FRONT if c in df.columns]
    return df.select(*head, *[c for c in df.columns if c not in head])


def merged_postings(spark: SparkSession, root: str) -> DataFrame:
    return denormalize_postings(load_postings_tables(spark, root))


def write_merged(df: DataFrame, out_dir: str) -> None:
    """The merged table as CSV with header (tags as pipe-joined text) and as Parquet."""
    write_csv(df, f"{out_dir}/merged_csv")
    write_parquet(df, f"{out_dir}/merged_parquet")


# ---------------------------------------------------------------- tag analytics

def top_skills(merged: DataFrame, n: int = 15) -> DataFrame:
    return top_tags(merged, "skills", "skill", n).select("rank", "skill", "count")


def top_paying_skills(merged: DataFrame, n: int = 20) -> DataFrame:
    """Skills by mean ``median_salary`` over (row, tag) pairs; no minimum support."""
    return mean_by_tag(merged, "skills", "median_salary", n, out="skill").select(
        "rank", "skill", F.col("mean_median_salary").alias("mean_salary"),
        F.col("n_median_salary").alias("n_salaries"))


def box_stats(df: DataFrame, keys: list[str], value: str, k: float = 1.5) -> DataFrame:
    """Quartiles (linear interpolation), IQR, whiskers at the furthest values within
    ``k`` IQR of the quartiles, and the outlier count, per group.

    Everything is read from one table of (group, value, count): the input is reduced
    once and written to the shared checkpoint folder, and the quartiles (ranked range
    by range, no group in one task), fences, whiskers and outlier counts all read
    that table rather than re-running the input and whatever joins produced it.
    """
    vc = cut_lineage(value_counts(df, keys, value))
    q = quantiles_from_counts(vc, keys, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    fences = q.select(*keys, (F.col("q1") - k * F.col("iqr")).alias("__lo"),
                      (F.col("q3") + k * F.col("iqr")).alias("__hi"))
    v = F.col("__v")
    outside = (v < F.col("__lo")) | (v > F.col("__hi"))
    extra = null_safe_join(vc, fences, keys, "inner").groupBy(*keys).agg(
        F.min(F.when(v >= F.col("__lo"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("__hi"), v)).alias("whisker_high"),
        F.coalesce(F.sum(F.when(outside, F.col("__cnt"))), F.lit(0)).cast("long").alias("outliers"))
    return null_safe_join(q, extra, keys, "left")

def industry_salary_spread(merged: DataFrame, n: int = 15) -> DataFrame:
    """Box statistics of ``median_salary`` for the n industries with the most (row, tag)
    pairs; an industry without salaries has n 0 and NULL statistics.

    The (industry, salary) pairs are written once to the shared checkpoint folder:
    the top list, the quartile ranges, fences and whiskers each read them again, and
    without the cut each read would redo every join that built ``merged``.
    """
    pairs = cut_lineage(explode_tags(merged, "industry_names", "industry", ["median_salary"]))
    top = pairs.groupBy("industry").agg(F.count(F.lit(1)).alias("pairs")).orderBy(
        F.desc("pairs"), F.asc("industry")).limit(n)
    kept = pairs.join(F.broadcast(top.select("industry")), "industry", "left_semi")
    stats = box_stats(kept, ["industry"], "median_salary")
    return top.join(stats, "industry", "left").select(
        "industry", "pairs", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "q1", "median", "q3",
        "whisker_low", "whisker_high",
        F.when(F.col("n").isNotNull(), F.col("outliers")).cast("long").alias("outliers"))


def company_size_salary_points(merged: DataFrame, cap: int = 10_000, seed: int = 42) -> DataFrame:
    """(job_id, employee_count, median_salary) with both positive; at most ``cap`` rows,
    chosen uniformly without replacement by a seeded hash order when there are more."""
    return scatter_points(merged, "employee_count", "median_salary", key="job_id", positive=True, cap=cap, seed=seed)


def industry_shares(merged: DataFrame, n: int = 15) -> DataFrame:
    """Counts and shares (of tag mentions) for the n largest industries, plus 'Other'."""
    return share_with_other(merged, "industry_names", n)


def skill_industry_salary(merged: DataFrame, n_skills: int = 10, n_industries: int = 10) -> DataFrame:
    """Mean ``median_salary`` per (top skill, top industry) pair; each top list is
    counted over all rows before any pairing."""
    return tag_pair_means(merged, "skills", "industry_names", "median_salary", n_skills, n_industries,
                          names=("skill", "industry")).select(
        "skill", "industry", F.col("mean_median_salary").alias("mean_salary"), "n")


def salary_model_features(merged: DataFrame, n: int = 15) -> DataFrame:
    """Feature rows of the salary model for rows with a salary: remote 0/1, head
    count (NULL as 0), first industry, and one flag per top-n skill (exact tags)."""
    return posting_features(merged.where(F.col("median_salary").isNotNull()), top_tag_list(merged, "skills", n), "median_salary")


def posting_features(merged: DataFrame, skills: list[str], *others: str) -> DataFrame:
    """What a pay model may know about a posting, for the given skills, with other columns as they are."""
    return merged.select(
        "job_id",
        F.col("remote_allowed").cast("int").alias("remote"),
        F.coalesce(F.col("employee_count"), F.lit(0.0)).alias("employee_count"),
        first_token(F.col("industry_names"), SEP, "Unknown").alias("first_industry"),
        multi_hot(split_tokens(F.col("skills"), SEP), skills).alias("skill_flags"),
        *others,
    )


def approx_salary_quartiles(merged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of ``median_salary`` per industry tag: mergeable sketches,
    rank error at most about 1/accuracy of the group size."""
    pairs = explode_tags(merged, "industry_names", "industry", ["median_salary"]).where(
        F.col("median_salary").isNotNull())
    q = F.percentile_approx("median_salary", [0.25, 0.5, 0.75], accuracy)
    return pairs.groupBy("industry").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "industry", "n", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"), F.col("__q")[2].alias("q3"))


# ------------------------------------------------------------ table profiling

def missing_profile(df: DataFrame) -> DataFrame:
    """Per column in table order: NULL count, row count, and percentage (2 decimals; NULL for an empty table)."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(F.col(f"`{c}`").isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)]
    row = df.agg(*aggs)
    entries = [F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column"),
                        F.col(f"__n{i}").cast("long").alias("nulls")) for i, c in enumerate(df.columns)]
    return row.select(F.explode(F.array(*entries)).alias("e"), "__rows").select(
        "e.position", "e.column", "e.nulls", F.col("__rows").alias("rows"),
        F.round(F.try_divide(F.lit(100.0) * F.col("e.nulls"), F.col("__rows")), 2).alias("pct"))


NUMERIC_TYPES = ("byte", "short", "integer", "long", "float", "double", "decimal")


def schema_profile(df: DataFrame) -> DataFrame:
    """Per column: position, name, Spark type, kind (numeric, categorical or other),
    non-null count, and the table's row count. One aggregate pass."""
    fields = df.schema.fields
    row = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count(F.col(f"`{f.name}`")).alias(f"__n{i}") for i, f in enumerate(fields)])
    entries = []
    for i, f in enumerate(fields):
        tname = f.dataType.typeName()
        kind = "numeric" if tname in NUMERIC_TYPES else ("categorical" if tname in ("string", "boolean") else "other")
        entries.append(F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column"),
                                F.lit(f.dataType.simpleString()).alias("spark_type"), F.lit(kind).alias("kind"),
                                F.col(f"__n{i}").cast("long").alias("non_null")))
    return row.select(F.explode(F.array(*entries)).alias("e"), "__rows").select(
        "e.*", F.col("__rows").alias("rows"))


def duplicate_rows(df: DataFrame, key: str = "job_id") -> DataFrame:
    """Rows, distinct rows, duplicates (rows minus distinct rows) and distinct keys."""
    per_row = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
    out = per_row.agg(F.sum("__n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    keys = df.agg(F.count_distinct(F.col(key)).alias("distinct_job_ids"))
    return with_one_row(out, keys).select("rows", "distinct_rows",
                                          (F.col("rows") - F.col("distinct_rows")).alias("duplicates"),
                                          "distinct_job_ids")


SUMMARY_PROBS = [0.25, 0.5, 0.75]


def numeric_summary(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per group (NULL keys are their own group): non-null count, NULL count, min,
    quartiles, mean, max; all statistics NULL when the group has no value."""
    v = F.col(value)
    basic = df.groupBy(*keys).agg(F.count(v).alias("n"), F.count_if(v.isNull()).alias("nulls"),
                                  F.min(v).cast("double").alias("min"), F.avg(v).alias("mean"),
                                  F.max(v).cast("double").alias("max"))
    q = exact_quantiles(df, keys, value, SUMMARY_PROBS, ["q1", "median", "q3"]).drop("n")
    return null_safe_join(basic, q, keys, "left")


def salary_summary(salaries: DataFrame, column: str = "min_salary") -> DataFrame:
    """Summary of one salary figure per pay period as stored (not annualized)."""
    return numeric_summary(salaries, ["pay_period"], column).select(
        "pay_period", "n", "nulls", "min", "q1", "median", "mean", "q3", "max")


def top_hiring_companies(postings: DataFrame, companies: DataFrame, n: int = 10) -> DataFrame:
    """The n companies with the most posting rows (ties by id), with their names."""
    counts = postings.where(F.col("company_id").isNotNull()).groupBy("company_id").agg(
        F.count(F.lit(1)).alias("postings"))
    order = [F.desc("postings"), F.asc("company_id")]
    top = number_rows(counts.orderBy(*order).limit(n), order)
    return top.join(companies.select("company_id", "name"), "company_id", "left").select(
        "rank", "company_id", "name", "postings")


def work_type_frequency(postings: DataFrame) -> DataFrame:
    return frequency_table(postings, "formatted_work_type")


# ---------------------------------------------------------------- queries

def denormalize_postings_query(spark: SparkSession, root: str) -> DataFrame:
    return merged_postings(spark, root)


def top_skills_query(spark: SparkSession, root: str) -> DataFrame:
    return top_skills(merged_postings(spark, root))


def top_paying_skills_query(spark: SparkSession, root: str) -> DataFrame:
    return top_paying_skills(merged_postings(spark, root))


def industry_salary_spread_query(spark: SparkSession, root: str) -> DataFrame:
    return industry_salary_spread(merged_postings(spark, root))


def company_size_salary_points_query(spark: SparkSession, root: str) -> DataFrame:
    return company_size_salary_points(merged_postings(spark, root))


def industry_shares_query(spark: SparkSession, root: str) -> DataFrame:
    return industry_shares(merged_postings(spark, root))


def skill_industry_salary_query(spark: SparkSession, root: str) -> DataFrame:
    return skill_industry_salary(merged_postings(spark, root))


def salary_model_features_query(spark: SparkSession, root: str) -> DataFrame:
    return salary_model_features(merged_postings(spark, root))


def approx_salary_quartiles_query(spark: SparkSession, root: str) -> DataFrame:
    return approx_salary_quartiles(merged_postings(spark, root))


def postings_missing_profile_query(spark: SparkSession, root: str) -> DataFrame:
    return missing_profile(read_table(spark, root, "postings"))


def postings_duplicate_count_query(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_rows(read_table(spark, root, "postings"))


def work_type_frequency_query(spark: SparkSession, root: str) -> DataFrame:
    return work_type_frequency(read_table(spark, root, "postings"))


def salary_summary_query(spark: SparkSession, root: str) -> DataFrame:
    return salary_summary(read_table(spark, root, "salaries"))


def table_schema_profile_query(spark: SparkSession, root: str, table: str = "postings") -> DataFrame:
    return schema_profile(read_table(spark, root, table))


def audit_postings_links_query(spark: SparkSession, root: str) -> DataFrame:
    """Side tables that don't exist count as empty."""
    return audit_links(load_postings_tables(spark, root), LINKS)


def top_hiring_companies_query(spark: SparkSession, root: str) -> DataFrame:
    return top_hiring_companies(read_table(spark, root, "postings"), read_table(spark, root, "companies"))


# ------------------------------------------------------------ salary model

def fit_pay_forest(rows: DataFrame, label: str, skills: list[str], trees: int, depth: int, seed: int):
    """A regression forest over rows of ``posting_features``, and the names of its encoded features."""
    from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler

    from cairn.operators.ml import FEATURES, fit_persisted, forest_regressor, reproducible

    flags = [f"skill_flags[{i}] AS skill_{i}" for i in range(len(skills))]
    stages = [StringIndexer(inputCol="first_industry", outputCol="fi_idx", handleInvalid="keep", stringOrderType="alphabetAsc"),
              OneHotEncoder(inputCol="fi_idx", outputCol="fi_vec", dropLast=True),
              SQLTransformer(statement=f"SELECT {', '.join(['*', *flags])} FROM __THIS__"),
              VectorAssembler(inputCols=["remote", "employee_count", "fi_vec", *(f"skill_{i}" for i in range(len(skills)))], outputCol=FEATURES),
              forest_regressor(label, trees=trees, depth=depth, seed=seed)]
    model = fit_persisted(stages, reproducible(rows, "job_id"))
    names = ["remote", "employee_count", *(f"first_industry_{level}" for level in model.stages[0].labels), *(f"skill_{s}" for s in skills)]
    return model, names


def salary_model(merged: DataFrame, n_skills: int = 15, test_size: float = 0.2, seed: int = 42, trees: int = 300,
                 depth: int = 30, out_dir: str | None = None) -> DataFrame:
    """Regression forest predicting ``median_salary`` from the remote flag, head count,
    first-industry indicators and top-skill indicators, on a seeded 80/20 split by job.

    Returns (kind, name, value): 'metric' rows r2, mae, n_train, n_test and one
    'importance' row per feature. With ``out_dir``, persists the model, writes the
    metrics and importances as CSV and a run manifest.
    """
    from cairn.operators.metrics import regression_metrics
    from cairn.operators.ml import feature_importance, save_run, split_random

    spark = merged.sparkSession
    skills = top_tag_list(merged, "skills", n_skills)
    rows = split_random(salary_model_features(merged, n_skills), "job_id", test_size, seed)
    model, names = fit_pay_forest(rows.where(F.col("part") == "train"), "median_salary", skills, trees, depth, seed)
    test = rows.where(F.col("part") == "test")
    pred = model.transform(test).select(F.col("median_salary").alias("y"), F.col("prediction").alias("pred"))
    metrics = regression_metrics(pred).where(F.col("metric") != "n").select(
        F.lit("metric").alias("kind"), F.col("metric").alias("name"), "value")
    sizes = rows.groupBy("part").agg(F.count(F.lit(1)).cast("double").alias("value")).select(
        F.lit("metric").alias("kind"), F.concat(F.lit("n_"), F.col("part")).alias("name"), "value")
    imp = feature_importance(model, names).select(F.lit("importance").alias("kind"), F.col("feature").alias("name"),
                                                        F.col("importance").alias("value"))
    report = metrics.unionByName(sizes).unionByName(imp)
    if out_dir:
        write_csv(report, f"{out_dir}/report_csv")
        save_run(model, {"features": names, "top_skills": skills, "test_size": test_size, "seed": seed,
                         "split": {r["name"]: r["value"] for r in sizes.collect()}}, out_dir)
    return report


def salary_analytics(merged: DataFrame) -> dict[str, DataFrame]:
    """The five tables behind the salary charts."""
    return {
        "best_paid_skills": top_paying_skills(merged),
        "industry_spread": industry_salary_spread(merged),
        "size_vs_pay": company_size_salary_points(merged),
        "industry_shares": industry_shares(merged),
        "skill_by_industry": skill_industry_salary(merged),
    }


def salary_analytics_long(merged: DataFrame) -> DataFrame:
    """The five chart tables stacked as (chart, label, detail, value, count)."""
    t = salary_analytics(merged)

    def part(df, chart, label, detail, value, count):
        return df.select(F.lit(chart).alias("chart"), label.cast("string").alias("label"),
                         detail.cast("string").alias("detail"), value.cast("double").alias("value"),
                         count.cast("long").alias("count"))

    spread_stats = ["n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"]
    spread = t["industry_spread"].select("industry", "pairs", F.explode(F.array(*[
        F.struct(F.lit(s).alias("stat"), F.col(s).cast("double").alias("v")) for s in spread_stats])).alias("e"))
    parts = [
        part(t["best_paid_skills"], "best_paid_skills", F.col("skill"), F.col("rank"), F.col("mean_salary"),
             F.col("n_salaries")),
        part(spread, "industry_spread", F.col("industry"), F.col("e.stat"), F.col("e.v"), F.col("pairs")),
        part(t["size_vs_pay"], "size_vs_pay", F.col("job_id"), F.col("employee_count"), F.col("median_salary"),
             F.lit(1)),
        part(t["industry_shares"], "industry_shares", F.col("label"), F.col("is_other"), F.col("share"),
             F.col("count")),
        part(t["skill_by_industry"], "skill_by_industry", F.col("skill"), F.col("industry"), F.col("mean_salary"),
             F.col("n")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_salary_tables(merged: DataFrame, out_dir: str) -> None:
    for name, df in salary_analytics(merged).items():
        write_csv(df, f"{out_dir}/{name}")


def salary_model_query(spark: SparkSession, root: str) -> DataFrame:
    return salary_model(merged_postings(spark, root))


def salary_analytics_query(spark: SparkSession, root: str) -> DataFrame:
    """The merged table is materialized once in the checkpoint folder and read by all
    five chart tables."""
    return salary_analytics_long(cut_lineage(merged_postings(spark, root)))


# Reference SQL (DuckDB, tables as views under their names) stating what the
# postings jobs return for the eight raw tables.

_STRIP = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"
_NUMBER = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"


def _tags_sql(col: str) -> str:
    return (f"list_filter(list_transform(string_split({col}, '|'), lambda x: {_STRIP.format(x='x')}), "
            f"lambda x: x <> '')")


DENORMALIZED_POSTINGS_SQL = f"""
WITH sk AS (
  SELECT js.job_id, array_to_string(list_sort(list_distinct(list(s.skill_name))), '|') AS skills
  FROM job_skills js LEFT JOIN skills s ON js.skill_id = s.skill_id GROUP BY js.job_id),
ind AS (
  SELECT ji.job_id, array_to_string(list_sort(list_distinct(list(i.industry_name))), '|') AS industry_names
  FROM job_industries ji LEFT JOIN industries i ON ji.industry_id = i.industry_id GROUP BY ji.job_id)
SELECT p.job_id, p.company_id, (sa.min_salary + sa.max_salary) / 2 AS median_salary,
  coalesce(lower(p.remote_allowed) IN ('true', '1', 'yes', 'y', 'remote', 't')
           OR (CASE WHEN regexp_full_match(p.remote_allowed, '{_NUMBER}') THEN TRY_CAST(p.remote_allowed AS DOUBLE) END) = 1,
           false) AS remote_allowed,
  CAST(ec.employee_count AS DOUBLE) AS employee_count, sk.skills, ind.industry_names,
  p.title, p.description, p.location, p.formatted_work_type, p.views, p.applies, p.listed_time, p.scraped_at,
  sa.salary_id, sa.max_salary, sa.med_salary, sa.min_salary, sa.pay_period, sa.currency, sa.compensation_type,
  c.name, c.description AS description_company, c.company_size, c.state, c.country, c.city, c.zip_code, c.url
FROM postings p
LEFT JOIN salaries sa ON p.job_id = sa.job_id
LEFT JOIN companies c ON p.company_id = c.company_id
LEFT JOIN employee_counts ec ON p.company_id = ec.company_id
LEFT JOIN sk ON p.job_id = sk.job_id
LEFT JOIN ind ON p.job_id = ind.job_id
"""

TOP_SKILLS_SQL = f"""
WITH m AS ({DENORMALIZED_POSTINGS_SQL}),
t AS (SELECT unnest({_tags_sql('skills')}) AS skill FROM m WHERE skills IS NOT NULL),
c AS (SELECT skill, count(*) AS count FROM t GROUP BY skill)
SELECT CAST(row_number() OVER (ORDER BY count DESC, skill) AS INTEGER) AS rank, skill, count
FROM c ORDER BY count DESC, skill LIMIT 15
"""

TOP_PAYING_SKILLS_SQL = f"""
WITH m AS ({DENORMALIZED_POSTINGS_SQL}),
t AS (SELECT unnest({_tags_sql('skills')}) AS skill, median_salary FROM m WHERE skills IS NOT NULL),
c AS (SELECT skill, avg(median_salary) AS mean_salary, count(median_salary) AS n_salaries FROM t GROUP BY skill)
SELECT CAST(row_number() OVER (ORDER BY mean_salary DESC NULLS LAST, skill) AS INTEGER) AS rank, skill, mean_salary,
       n_salaries
FROM c ORDER BY mean_salary DESC NULLS LAST, skill LIMIT 20
"""

INDUSTRY_SHARES_SQL = f"""
WITH m AS ({DENORMALIZED_POSTINGS_SQL}),
t AS (SELECT unnest({_tags_sql('industry_names')}) AS label FROM m WHERE industry_names IS NOT NULL),
c AS (SELECT label, count(*) AS count FROM t GROUP BY label),
r AS (SELECT label, count, row_number() OVER (ORDER BY count DESC, label) AS rn FROM c),
total AS (SELECT sum(count) AS n FROM c),
rows AS (
  SELECT CAST(rn AS INTEGER) AS rank, label, false AS is_other, count FROM r WHERE rn <= 15
  UNION ALL
  SELECT 16, 'Other', true, CAST(sum(count) AS BIGINT) FROM r WHERE rn > 15 HAVING count(*) > 0)
SELECT rank, label, is_other, count, 100.0 * count / (SELECT n FROM total) AS share FROM rows
"""

SKILL_INDUSTRY_SALARY_SQL = f"""
WITH m AS ({DENORMALIZED_POSTINGS_SQL}),
s AS (SELECT skill FROM (SELECT unnest({_tags_sql('skills')}) AS skill FROM m WHERE skills IS NOT NULL)
      GROUP BY skill ORDER BY count(*) DESC, skill LIMIT 10),
i AS (SELECT industry FROM (SELECT unnest({_tags_sql('industry_names')}) AS industry FROM m
                            WHERE industry_names IS NOT NULL)
      GROUP BY industry ORDER BY count(*) DESC, industry LIMIT 10),
rows AS (SELECT row_number() OVER () AS rid, * FROM m WHERE median_salary IS NOT NULL),
rs AS (SELECT rid, median_salary, unnest({_tags_sql('skills')}) AS skill FROM rows WHERE skills IS NOT NULL),
ri AS (SELECT rid, unnest({_tags_sql('industry_names')}) AS industry FROM rows WHERE industry_names IS NOT NULL)
SELECT rs.skill, ri.industry, avg(rs.median_salary) AS mean_salary, count(*) AS n
FROM rs JOIN ri ON rs.rid = ri.rid
WHERE rs.skill IN (SELECT skill FROM s) AND ri.industry IN (SELECT industry FROM i)
GROUP BY rs.skill, ri.industry
"""

INDUSTRY_SALARY_SPREAD_SQL = f"""
WITH m AS ({DENORMALIZED_POSTINGS_SQL}),
t AS (SELECT unnest({_tags_sql('industry_names')}) AS industry, median_salary FROM m WHERE industry_names IS NOT NULL),
top AS (SELECT industry, count(*) AS pairs FROM t GROUP BY industry ORDER BY pairs DESC, industry LIMIT 15),
q AS (SELECT industry, count(median_salary) AS n, quantile_cont(median_salary, 0.25) AS q1,
             quantile_cont(median_salary, 0.5) AS median, quantile_cont(median_salary, 0.75) AS q3
      FROM t WHERE industry IN (SELECT industry FROM top) GROUP BY industry),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q),
w AS (SELECT t.industry, min(median_salary) FILTER (WHERE median_salary >= f.lo) AS whisker_low,
             max(median_salary) FILTER (WHERE median_salary <= f.hi) AS whisker_high,
             count(*) FILTER (WHERE median_salary < f.lo OR median_salary > f.hi) AS outliers
      FROM t JOIN f ON t.industry = f.industry WHERE median_salary IS NOT NULL GROUP BY t.industry)
SELECT top.industry, top.pairs, coalesce(f.n, 0) AS n, CASE WHEN f.n > 0 THEN f.q1 END AS q1,
       CASE WHEN f.n > 0 THEN f.median END AS median, CASE WHEN f.n > 0 THEN f.q3 END AS q3,
       w.whisker_low, w.whisker_high, CASE WHEN f.n > 0 THEN w.outliers END AS outliers
FROM top LEFT JOIN f ON top.industry = f.industry LEFT JOIN w ON top.industry = w.industry
"""

POSTINGS_DUPLICATE_COUNT_SQL = """
SELECT count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM postings)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM postings)) AS duplicates,
       count(DISTINCT job_id) AS distinct_job_ids
FROM postings
"""

WORK_TYPE_FREQUENCY_SQL = """
SELECT formatted_work_type, count(*) AS count,
       round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS pct
FROM postings WHERE formatted_work_type IS NOT NULL GROUP BY formatted_work_type
"""

SALARY_SUMMARY_SQL = """
SELECT pay_period, count(min_salary) AS n, count(*) - count(min_salary) AS nulls, min(min_salary) AS min,
       quantile_cont(min_salary, 0.25) AS q1, quantile_cont(min_salary, 0.5) AS median, avg(min_salary) AS mean,
       quantile_cont(min_salary, 0.75) AS q3, max(min_salary) AS max
FROM salaries GROUP BY pay_period
"""

TOP_HIRING_COMPANIES_SQL = """
WITH c AS (SELECT company_id, count(*) AS postings FROM postings WHERE company_id IS NOT NULL GROUP BY company_id
           ORDER BY postings DESC, company_id LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY c.postings DESC, c.company_id) AS INTEGER) AS rank, c.company_id,
       co.name, c.postings
FROM c LEFT JOIN companies co ON c.company_id = co.company_id
"""

POSTINGS_MISSING_PROFILE_SQL = """
WITH cols AS (SELECT * FROM (VALUES (1, 'job_id'), (2, 'company_id'), (3, 'title'), (4, 'description'),
  (5, 'location'), (6, 'remote_allowed'), (7, 'formatted_work_type'), (8, 'views'), (9, 'applies'),
  (10, 'listed_time'), (11, 'scraped_at')) t(position, name)),
n AS (SELECT count(*) AS rows,
  count(*) - count(job_id) AS c1, count(*) - count(company_id) AS c2, count(*) - count(title) AS c3,
  count(*) - count(description) AS c4, count(*) - count(location) AS c5, count(*) - count(remote_allowed) AS c6,
  count(*) - count(formatted_work_type) AS c7, count(*) - count(views) AS c8, count(*) - count(applies) AS c9,
  count(*) - count(listed_time) AS c10, count(*) - count(scraped_at) AS c11 FROM postings)
SELECT CAST(position AS INTEGER) AS position, name AS "column",
  CASE position WHEN 1 THEN c1 WHEN 2 THEN c2 WHEN 3 THEN c3 WHEN 4 THEN c4 WHEN 5 THEN c5 WHEN 6 THEN c6
    WHEN 7 THEN c7 WHEN 8 THEN c8 WHEN 9 THEN c9 WHEN 10 THEN c10 ELSE c11 END AS nulls, rows,
  round(100.0 * CASE position WHEN 1 THEN c1 WHEN 2 THEN c2 WHEN 3 THEN c3 WHEN 4 THEN c4 WHEN 5 THEN c5
    WHEN 6 THEN c6 WHEN 7 THEN c7 WHEN 8 THEN c8 WHEN 9 THEN c9 WHEN 10 THEN c10 ELSE c11 END / rows, 2) AS pct
FROM cols, n
"""

AUDIT_POSTINGS_LINKS_SQL = "\nUNION ALL\n".join(
    f"""
(WITH l AS (SELECT {key} AS k, count(*) AS n FROM {table} GROUP BY {key}), o AS (SELECT DISTINCT {key} AS k FROM {owner})
SELECT '{table}.{key}' AS link, '{owner}' AS owner, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows,
       CAST(coalesce(sum(n) FILTER (l.k IS NULL), 0) AS BIGINT) AS null_rows,
       CAST(coalesce(sum(n) FILTER (l.k IS NOT NULL AND o.k IS NULL), 0) AS BIGINT) AS unmatched_rows,
       count(*) FILTER (l.k IS NOT NULL AND o.k IS NULL) AS unmatched_keys, count(*) FILTER (l.k IS NOT NULL AND n > 1) AS repeated_keys,
       (SELECT count(*) FROM o WHERE k IS NOT NULL AND k NOT IN (SELECT k FROM l WHERE k IS NOT NULL)) AS unused_keys
FROM l LEFT JOIN o ON l.k = o.k)"""
    for table, key, owner in LINKS
)
