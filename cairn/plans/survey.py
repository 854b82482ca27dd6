"""Marketing survey preparation and profiling.

A raw survey table has ``event_id`` (key), numbers ``balance``, ``day``, ``hour``,
texts ``job``, ``marital`` and the yes/no target ``y``. ``prepare_survey`` cleans,
imputes, de-outliers, scales and encodes it. Each step learns a few numbers (a
mode, fences, ranges, the level lists) on the output of the step before; those
bounded statistics are computed by Spark and applied as literals, so the plan
does not grow with every step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.functions.scalars import safe_corr
from cairn.operators.aggregates import contingency, number_rows, with_one_row
from cairn.operators.filters import filter_blank, filter_in
from cairn.operators.ml import fit_logistic, pca_project, reproducible, save_run, score, split_random
from cairn.operators.ml import pca_variance as ml_pca_variance
from cairn.operators.ordering import compare_stages
from cairn.operators.cleaning import (
    fit_levels, impute_mean, impute_mode, impute_proportional, indicator_columns, iqr_fences, long_form, min_max_scale,
    ordinal_encode, replace_outliers, sentinel_to_null,
)
from cairn.operators.cleaning import standardize as standardize_columns
from cairn.operators.ranking import rank_ranges
from cairn.operators.statistics import corr_listwise, histogram
from cairn.plans.postings import box_stats, numeric_summary
from cairn.session import cut_lineage
from cairn.sources.files import write_csv

NUMERIC = ["balance", "day", "hour"]
TEXT = ["job", "marital", "y"]
TARGET_CODES = {"yes": 1, "no": 2}


def prepare_survey(raw: DataFrame, k: float = 1.5) -> DataFrame:
    """Drop rows with NULL day; replace 'unknown' job by the most frequent other job;
    drop rows with blank marital; move values outside the IQR fences to Q3; scale to
    [0, 1] (NULL for a constant column); one 0/1 column per job and marital level;
    code the target yes 1, no 2."""
    df = raw.where(F.col("day").isNotNull())
    df = impute_mode(df, "job", tokens=["unknown"], fill_null=False)
    df = df.where(F.coalesce(F.col("marital"), F.lit("")) != "")
    df = min_max_scale(replace_outliers(df, NUMERIC, k, "q3"), NUMERIC)
    indicators = indicator_columns(fit_levels(df, ["job", "marital"]))
    y_code = ordinal_encode(F.col("y"), TARGET_CODES)
    return df.select("event_id", *NUMERIC, "job", "marital", *indicators, y_code.alias("y_code"))


def call_list(survey: DataFrame, test_size: float = 0.2, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Customers without an answer, ranked by their predicted chance of a yes: ``rank``, ``customer_id``, ``probability``.

    ``survey`` has ``customer_id``, ``balance``, ``job``, ``education`` and ``answer`` (yes, no or NULL). Customers without
    an education level are left out; an unknown job becomes the most frequent one and an unknown balance the mean.
    A logistic regression learns from the answered customers. With ``out_dir``, it is saved there with a manifest,
    and beside it the accuracy of a like model on answers held out at random and the commoner answer's share there.
    """
    known = sentinel_to_null(filter_blank(survey, "education"), "job", ["unknown"])
    rows = cut_lineage(impute_mean(impute_mode(known, "job"), "balance"))
    answered = filter_in(rows, "answer", ["yes", "no"]).withColumn("yes", (F.col("answer") == "yes").cast("int"))
    features = {"numeric": ["balance"], "categorical": ["job", "education"]}
    model = fit_logistic(reproducible(answered, "customer_id"), "yes", **features)
    if out_dir:
        parts = cut_lineage(split_random(answered, "customer_id", test_size, seed, exact=True))
        tried = fit_logistic(reproducible(parts.where("part = 'train'"), "customer_id"), "yes", **features)
        held_out = score(tried, parts.where("part = 'test'"), "customer_id").join(answered, "customer_id")
        share = F.avg("yes")
        accuracy = F.avg((F.col("predicted") == F.col("yes")).cast("int"))
        write_csv(held_out.agg(F.count("*").alias("n"), accuracy.alias("accuracy"), F.greatest(share, 1 - share).alias("commoner_share")), f"{out_dir}/holdout_metrics")
        save_run(model, {**features, "seed": seed}, out_dir)
    scored = score(model, rows.where("answer IS NULL"), "customer_id").select("customer_id", "probability", (-F.col("probability")).alias("order"))
    ranked = rank_ranges(cut_lineage(scored), [], "order", tiebreak=["customer_id"])
    return ranked.select((F.col("_before") + 1).cast("int").alias("rank"), "customer_id", "probability")


def feature_columns(prepared: DataFrame) -> list[str]:
    """Every numeric and 0/1 column except the key and the coded target."""
    numeric = ("double", "integer", "long", "float", "short", "byte")
    return [f.name for f in prepared.schema.fields
            if f.dataType.typeName() in numeric and f.name not in ("event_id", "y_code")]


def top_correlated(prepared: DataFrame, k: int = 6) -> DataFrame:
    """Features ranked by |Pearson r| with y_code over complete rows; undefined r left out."""
    feats = feature_columns(prepared)
    complete = prepared.na.drop(subset=feats + ["y_code"])
    row = complete.agg(*[safe_corr(f, "y_code").alias(f) for f in feats])
    long = row.select(F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("r"))
                                          for f in feats])).alias("e")).select("e.*").where(F.col("r").isNotNull())
    top = long.withColumn("abs_r", F.abs("r")).orderBy(F.desc("abs_r"), F.asc("feature")).limit(k)
    return number_rows(top, [F.desc("abs_r"), F.asc("feature")]).select("rank", "feature", "r", "abs_r")


def pca_variance(prepared: DataFrame, target: float = 0.90) -> DataFrame:
    """Eigenvalue, share and cumulative share per principal component of the
    standardized features; reaches_target marks the first component reaching ``target``."""
    return ml_pca_variance(prepared, "event_id", feature_columns(prepared), target)


def pca_scores(prepared: DataFrame, k: int = 30) -> DataFrame:
    """Scores of each complete row on components 1..k (k capped at the feature count);
    each component's largest-magnitude loading is made positive."""
    return pca_project(prepared, "event_id", feature_columns(prepared), k)


def outlier_report(raw: DataFrame, cols=tuple(NUMERIC), k: float = 1.5) -> DataFrame:
    """Per column: fences, count strictly outside and its share of all rows; a 'total'
    row adds the counts (its share may pass 100)."""
    fences = iqr_fences(raw, cols, k)
    long = long_form(raw, cols).where(F.col("value").isNotNull())
    counted = long.join(F.broadcast(fences), "column").groupBy("column").agg(
        F.count_if((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))).alias("outliers"))
    rows = raw.agg(F.count(F.lit(1)).alias("__rows"))
    per = with_one_row(fences.join(counted, "column", "left"), rows).select(
        "column", "lower", "upper", F.coalesce("outliers", F.lit(0)).cast("long").alias("outliers"),
        (F.lit(100.0) * F.coalesce("outliers", F.lit(0)) / F.col("__rows")).alias("pct"), "__rows")
    total = per.groupBy().agg(F.sum("outliers").cast("long").alias("outliers"), F.first("__rows").alias("__rows"))
    total = total.select(F.lit("total").alias("column"), F.lit(None).cast("double").alias("lower"),
                         F.lit(None).cast("double").alias("upper"), "outliers",
                         (F.lit(100.0) * F.col("outliers") / F.col("__rows")).alias("pct"))
    return per.drop("__rows").unionByName(total)


def sentinel_profile(raw: DataFrame, token: str = "unknown") -> DataFrame:
    """Per text column: how many values equal ``token`` exactly."""
    cols = [f.name for f in raw.schema.fields if f.dataType.typeName() == "string"]
    row = raw.agg(*[F.count_if(F.col(c) == token).alias(c) for c in cols])
    return row.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("long").alias("count"))
                                          for c in cols])).alias("e")).select(
        "e.column", "e.count", (F.col("e.count") > 0).alias("has_token"))


def job_contingency(prepared: DataFrame) -> DataFrame:
    return contingency(prepared, "job", "y_code", dense=True).select("job", "y_code", "count")


def stage_comparison(raw: DataFrame, prepared: DataFrame, col: str = "job") -> DataFrame:
    """Level counts of ``col`` per stage ('raw', 'clean'), NULL kept as a level."""
    return compare_stages({"raw": raw, "clean": prepared}, col)


def correlation_listwise(prepared: DataFrame, cols=("balance", "day", "hour", "y_code")) -> DataFrame:
    """Pearson r for every ordered pair of the non-constant columns over rows complete in all."""
    return corr_listwise(prepared, cols)


def survey_box_stats(raw: DataFrame) -> DataFrame:
    """Box-plot figures of balance per job, 'unknown' as its own level."""
    b = box_stats(raw, ["job"], "balance")
    return b.select("job", "n", "q1", "median", "q3", "iqr", F.col("whisker_low").alias("whisker_lo"),
                    F.col("whisker_high").alias("whisker_hi"), "outliers")


def survey_histogram(raw: DataFrame, bins: int = 13) -> DataFrame:
    return histogram(raw, "balance", bins, groups=["y"]).select("y", "bin", "lo", "hi", "count")


def survey_numeric_summary(raw: DataFrame, cols=tuple(NUMERIC)) -> DataFrame:
    s = numeric_summary(long_form(raw, cols), ["column"], "value")
    return s.select("column", "nulls", "min", "q1", "median", "mean", "q3", "max")


def standardize(raw: DataFrame, cols=tuple(NUMERIC)) -> DataFrame:
    """z = (x - mean) / sample deviation per column; NULL stays NULL; a column with zero
    or undefined deviation is NULL throughout."""
    return standardize_columns(raw, list(cols)).select("event_id", *[f"{c}_z" for c in cols])


def impute_job_shares(raw: DataFrame, token: str = "unknown", seed: int = 3) -> DataFrame:
    """Replace each ``token`` job by a level drawn with probability equal to its share
    among rows holding a real level, from a seeded hash of the key."""
    return impute_proportional(raw, "job", token, "event_id", seed).select("event_id", "job", "imputed")
