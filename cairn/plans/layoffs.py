"""Layoff trends: harmonize a loosely named layoff export, then roll it up.

``harmonize_layoffs`` turns whatever column names an export uses into eight
standard columns with parsed numbers and dates, keeps 2020-2025, and drops
negative totals. Every other job here reads its output: totals by industry,
year and month, dashboard slices, filter options, correlations and one summary
table that doubles as a plain-text report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from cairn.functions.scalars import (
    date_parts, format_measure, last_token, parse_timestamp, safe_corr, strip_text, to_numeric,
)
from cairn.operators.aggregates import distinct_values, sum_by, top_groups
from cairn.operators.filters import filter_dates, filter_non_negative, slice_by
from cairn.operators.ordering import scatter_points
from cairn.operators.schema import first_populated, snake_case_columns
from cairn.operators.statistics import corr_pairwise
from cairn.session import fresh_location
from cairn.sources.files import read_any, read_table, write_csv, write_parquet, write_text

# Candidate source names for each standard column, in priority order.
TEXT_ALIASES = {
    "company": ["company", "employer", "organization"],
    "industry": ["industry", "sector"],
    "country": ["country", "location_country", "hq_country", "location"],
    "stage": ["stage", "funding_stage"],
}
NUMBER_ALIASES = {
    "funds_raised_millions": ["funds_raised_millions", "funds_raised_usd_millions", "funds_raised_usd_m",
                              "raised", "funds_millions"],
    "total_laid_off": ["total_laid_off", "laid_off", "num_laid_off", "n_laid_off", "number_laid_off"],
    "percentage_laid_off": ["percentage_laid_off", "pct_laid_off", "percent_laid_off"],
}
DATE_ALIASES = ["date", "layoff_date", "reported_date", "announcement_date", "month", "event_date"]

ALIASES = {**TEXT_ALIASES, **NUMBER_ALIASES, "date": DATE_ALIASES}

HARMONIZED_COLUMNS = ["company", "industry", "country", "stage", "funds_raised_millions", "total_laid_off",
                      "percentage_laid_off", "date", "year", "month_period", "year_month"]

# The columns correlated with each other, in report order.
MEASURES = ["total_laid_off", "percentage_laid_off", "funds_raised_millions"]


def harmonize_columns(df: DataFrame, populated: dict[str, str | None] | None = None) -> DataFrame:
    """Standard columns, parsed, before any row filter.

    ``populated`` maps each standard name to its source column; by default it is
    learned from the data (the first candidate holding any value). A stream
    passes a mapping decided from the schema alone.
    """
    df = snake_case_columns(df)
    present = next((c for c in DATE_ALIASES if c in df.columns), None)
    if present is None:
        raise ValueError(f"No date column among {DATE_ALIASES}")
    if populated is None:
        populated = first_populated(df, ALIASES)
    date_col = populated.get("date") or present
    types = {f.name: f.dataType for f in df.schema.fields}

    def src(name: str) -> Column | None:
        return F.col(f"`{populated[name]}`") if populated.get(name) else None

    cols = {}
    for name in ("company", "industry", "stage"):
        cols[name] = strip_text(src(name)) if src(name) is not None else F.lit(None).cast("string")
    country = src("country")
    cols["country"] = last_token(country.cast("string")) if country is not None else F.lit(None).cast("string")
    for name in NUMBER_ALIASES:
        s = src(name)
        cols[name] = to_numeric(s, types[populated[name]]) if s is not None else F.lit(None).cast("double")
    cols["date"] = parse_timestamp(F.col(f"`{date_col}`"), dtype=types[date_col])
    return df.select(*[v.alias(k) for k, v in cols.items()])


# The period that harmonizing keeps, up to midnight starting the last day.
FIRST_DATE, LAST_DATE = "2020-01-01", "2025-12-31"


def harmonize_layoffs(df: DataFrame, lo: str = FIRST_DATE, hi: str = LAST_DATE,
                      populated: dict[str, str | None] | None = None) -> DataFrame:
    """Standard layoff table: text stripped, country from the location's last part,
    numbers parsed (anything else NULL), dates parsed; rows kept from ``lo`` to
    midnight starting ``hi``; negative totals dropped, NULL totals kept; year,
    first day of month and ``yyyy-MM`` added. Repeated rows stay."""
    out = harmonize_columns(df, populated)
    out = filter_non_negative(filter_dates(out, "date", lo, hi), "total_laid_off")
    parts = date_parts(F.col("date"))
    return out.withColumns({k: parts[k] for k in ("year", "month_period", "year_month")}).select(
        *HARMONIZED_COLUMNS)


def load_harmonized(spark: SparkSession, root: str) -> DataFrame:
    return harmonize_layoffs(read_table(spark, root, "layoffs"))


def harmonize_file(spark: SparkSession, path: str) -> DataFrame:
    """Harmonize a layoff export read by its suffix (csv, parquet or json)."""
    return harmonize_layoffs(read_any(spark, path))


def write_harmonized(df: DataFrame, out_dir: str) -> None:
    """Write the harmonized table as CSV (with header) and as Parquet."""
    write_csv(df, f"{out_dir}/harmonized_csv")
    write_parquet(df, f"{out_dir}/harmonized_parquet")


def layoffs_by_industry(h: DataFrame) -> DataFrame:
    """Total laid off (NULL as 0) and row count per non-null industry."""
    return sum_by(h, "industry", "total_laid_off").select("industry", "total", "rounds")


def monthly_layoffs(h: DataFrame) -> DataFrame:
    """Total laid off and row count per calendar month that has rows."""
    return sum_by(h, ["month_period", "year_month"], "total_laid_off")


def layoffs_by_year(h: DataFrame, dimensions=("company", "country", "industry")) -> DataFrame:
    """Total laid off per calendar year for every company, country and industry, stacked
    under ``dimension`` and ``label``.

    One scan: every row is expanded into one (dimension, label) pair per dimension
    before a single aggregation.
    """
    dims = [dimensions] if isinstance(dimensions, str) else list(dimensions)
    pairs = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("label")) for d in dims]))
    expanded = h.select(pairs.alias("p"), "year", "total_laid_off").select("p.*", "year", "total_laid_off")
    return sum_by(expanded, ["dimension", "label", "year"], "total_laid_off")


def company_layoff_rounds(h: DataFrame) -> DataFrame:
    """Each company's layoff rounds in order, with the days since the last one and the running total.

    A round is all that a company reports for one day. Names differing in case are one
    company, and rows equal in every column count once. A company has at most one round a
    day, so its window stays small however often it reports.
    """
    once = h.withColumn("company", F.lower("company")).where("trim(company) != ''").distinct()
    days = once.groupBy("company", F.to_date("date").alias("day")).agg(F.coalesce(F.sum("total_laid_off"), F.lit(0.0)).alias("laid_off"))
    before = Window.partitionBy("company").orderBy("day")
    return days.select(
        "company",
        "day",
        F.row_number().over(before).alias("round"),
        "laid_off",
        F.datediff("day", F.lag("day").over(before)).alias("days_since"),
        F.sum("laid_off").over(before.rowsBetween(Window.unboundedPreceding, 0)).alias("running_total"),
    )


def _reject_reasons(df: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """An export with snake-case names, and for each number and the date why its value is lost: null if it isn't.

    Reasons come under the export's own column names.
    """
    df = snake_case_columns(df)
    sources = first_populated(df, {name: ALIASES[name] for name in (*NUMBER_ALIASES, "date")})
    reasons = {}
    for target, source in sources.items():
        if source is None:
            continue
        column, kind = F.col(f"`{source}`"), df.schema[source].dataType
        text = strip_text(column)
        missing = text.isNull() | (text == "") | (F.isnan(column) if isinstance(kind, FractionalType) else F.lit(False))
        read = parse_timestamp(column, dtype=kind) if target == "date" else to_numeric(column, kind)
        reason = F.when(missing, "missing").when(read.isNull(), "unreadable")
        if target == "date":
            reason = reason.when(~read.between(F.lit(FIRST_DATE).cast("timestamp_ntz"), F.lit(LAST_DATE).cast("timestamp_ntz")), "range")
        elif target == "total_laid_off":
            reason = reason.when(read < 0, "negative")
        reasons[source] = reason
    return df, reasons


def layoff_rejects(df: DataFrame, out_dir: str | None = None) -> DataFrame:
    """What harmonizing an export loses, counted by ``field``, ``reason`` and ``value``.

    ``drops_row`` tells whether harmonizing drops such rows or only empties the value: every
    reason of the date drops them, and a negative total. A row counts under each of its fields. With
    ``out_dir``, the dropped rows are written there whole, to a quarantine table.
    """
    df, reasons = _reject_reasons(df)
    date = next((source for source in reasons if source in DATE_ALIASES), None)
    if date is None:
        raise ValueError(f"No date column among {DATE_ALIASES}")
    if out_dir:
        dropped = reasons[date].isNotNull()
        for reason in reasons.values():
            dropped = dropped | F.coalesce(reason == "negative", F.lit(False))
        write_parquet(df.where(dropped), f"{out_dir}/quarantine")
    entries = [
        F.struct(
            F.lit(source).alias("field"),
            reason.alias("reason"),
            F.when(reason != "missing", strip_text(F.col(f"`{source}`"))).alias("value"),
            (F.lit(source == date) | (reason == "negative")).alias("drops_row"),
        )
        for source, reason in reasons.items()
    ]
    found = df.select(F.explode(F.array(*entries)).alias("entry")).select("entry.*").where("reason IS NOT NULL")
    counted = found.groupBy("field", "reason", "value", "drops_row").agg(F.count("*").alias("rows"))
    return counted.select("field", "reason", "value", "rows", "drops_row")


def layoff_dashboard_slice(h: DataFrame, group: str = "company", n: int = 10, industry: str | None = None,
                           country: str | None = None, stage: str | None = None,
                           year: int | None = None) -> DataFrame:
    """Top-n groups by total laid off after optional equality filters."""
    sliced = slice_by(h, industry=industry, country=country, stage=stage, year=year)
    return top_groups(sliced, group, "total_laid_off", n=n).select("rank", "label", "total")


def layoff_correlation_matrix(h: DataFrame, cols=tuple(MEASURES)) -> DataFrame:
    """Pearson's r and pair count for every ordered pair of the measures, each pair on
    its complete rows."""
    return corr_pairwise(h, cols)


def funds_vs_layoffs_points(h: DataFrame) -> DataFrame:
    """Every harmonized row with both funds and total, stage carried; no cap."""
    return scatter_points(h, "funds_raised_millions", "total_laid_off", color="stage")


def layoff_filter_options(h: DataFrame) -> DataFrame:
    """Distinct non-null industry, country and stage values as (field, value)."""
    return distinct_values(h, ["industry", "country", "stage"])


def _section(df: DataFrame, section: str, label: Column, value: Column, rank: Column | None = None) -> DataFrame:
    return df.select(F.lit(section).alias("section"), (rank if rank is not None else F.lit(1)).cast("int").alias("rank"),
                     label.cast("string").alias("label"), value.cast("double").alias("value"))


def layoff_insights(h: DataFrame, min_pairs: int = 3) -> DataFrame:
    """One summary table (section, rank, label, value, display).

    total; peak month and year (earliest on ties); top 5 industries, countries and
    stages and top 10 companies by total (ties by label, NULL labels ignored); the
    correlation of totals with funds over complete rows (NULL below ``min_pairs``).
    Totals treat NULL as 0. display truncates whole numbers toward zero with comma
    separators, shows the correlation to three decimals, and an em dash if NULL.
    """
    h = h.select("company", "industry", "country", "stage", "year", "year_month", "total_laid_off",
                 "funds_raised_millions")
    parts = [_section(h.agg(F.coalesce(F.sum("total_laid_off"), F.lit(0.0)).alias("v")), "total",
                      F.lit(None), F.col("v"))]
    for section, period in (("peak_month", "year_month"), ("peak_year", "year")):
        top = top_groups(h, period, "total_laid_off", n=1)
        parts.append(_section(top, section, F.col("label"), F.col("total")))
    for section, n in (("industry", 5), ("country", 5), ("stage", 5), ("company", 10)):
        top = top_groups(h, section, "total_laid_off", n=n)
        parts.append(_section(top, section, F.col("label"), F.col("total"), F.col("rank")))
    corr = h.agg(safe_corr("total_laid_off", "funds_raised_millions").alias("r"),
                 F.regr_count(F.col("total_laid_off"), F.col("funds_raised_millions")).alias("n"))
    parts.append(_section(corr, "correlation", F.lit(None),
                          F.when(F.col("n") >= min_pairs, F.col("r"))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    display = F.when(F.col("section") == "correlation", format_measure("value", 3)).otherwise(
        format_measure("value", 0))
    return out.withColumn("display", display)


def insights_report(insights: DataFrame) -> DataFrame:
    """The summary as Markdown lines, one row per line, in section order."""
    order = F.array_position(F.array(*[F.lit(s) for s in (
        "total", "peak_month", "peak_year", "industry", "country", "stage", "company", "correlation")]),
        F.col("section"))
    line = F.when(F.col("label").isNull(), F.format_string("- %s: %s", F.col("section"), F.col("display"))) \
        .otherwise(F.format_string("- %s %d: %s — %s", F.col("section"), F.col("rank"), F.col("label"),
                                   F.col("display")))
    return insights.select(order.alias("o"), "rank", line.alias("line")).orderBy("o", "rank").select("line")


def write_insights(insights: DataFrame, out_dir: str) -> None:
    """Write the summary both as a table (Parquet) and as a plain-text report."""
    write_parquet(insights, f"{out_dir}/insights_table")
    write_text(insights_report(insights).coalesce(1), "line", f"{out_dir}/insights_report")


# Queries over a folder of tables: each takes (spark, root) and returns a DataFrame.

def harmonize_layoffs_query(spark: SparkSession, root: str) -> DataFrame:
    return load_harmonized(spark, root)


def layoffs_by_industry_query(spark: SparkSession, root: str) -> DataFrame:
    return layoffs_by_industry(load_harmonized(spark, root))


def monthly_layoffs_query(spark: SparkSession, root: str) -> DataFrame:
    return monthly_layoffs(load_harmonized(spark, root))


def layoffs_by_year_query(spark: SparkSession, root: str) -> DataFrame:
    return layoffs_by_year(load_harmonized(spark, root))


def layoff_dashboard_slice_query(spark: SparkSession, root: str) -> DataFrame:
    return layoff_dashboard_slice(load_harmonized(spark, root))


def company_layoff_rounds_query(spark: SparkSession, root: str) -> DataFrame:
    return company_layoff_rounds(load_harmonized(spark, root))


def layoff_rejects_query(spark: SparkSession, root: str) -> DataFrame:
    return layoff_rejects(read_table(spark, root, "layoffs"), fresh_location(spark, "layoff-rejects"))


def layoff_correlation_matrix_query(spark: SparkSession, root: str) -> DataFrame:
    return layoff_correlation_matrix(load_harmonized(spark, root))


def funds_vs_layoffs_points_query(spark: SparkSession, root: str) -> DataFrame:
    return funds_vs_layoffs_points(load_harmonized(spark, root))


def layoff_filter_options_query(spark: SparkSession, root: str) -> DataFrame:
    return layoff_filter_options(load_harmonized(spark, root))


def layoff_insights_query(spark: SparkSession, root: str) -> DataFrame:
    return layoff_insights(load_harmonized(spark, root))


# Reference SQL (DuckDB, tables as views under their names) stating what the
# layoff jobs return for an export with the columns company, location, industry,
# laid_off, percent_laid_off, layoff_date, stage and funds_raised_usd_m.

HARMONIZED_LAYOFFS_SQL = r"""
WITH parsed AS (
  SELECT
    regexp_replace(company, '^\s+|\s+$', '', 'g') AS company,
    regexp_replace(industry, '^\s+|\s+$', '', 'g') AS industry,
    CASE WHEN location IS NULL THEN NULL ELSE coalesce(
      list_filter(list_transform(string_split(location, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
                  lambda x: x <> '')[-1], location) END AS country,
    regexp_replace(stage, '^\s+|\s+$', '', 'g') AS stage,
    CASE WHEN isnan(funds_raised_usd_m) THEN NULL ELSE funds_raised_usd_m END AS funds_raised_millions,
    CASE WHEN regexp_full_match(regexp_replace(laid_off, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
         THEN CAST(regexp_replace(laid_off, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS total_laid_off,
    CASE WHEN regexp_full_match(regexp_replace(percent_laid_off, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
         THEN CAST(regexp_replace(percent_laid_off, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS percentage_laid_off,
    coalesce(try_strptime(trim(layoff_date), '%Y-%m-%d'), try_strptime(trim(layoff_date), '%m/%d/%Y'),
             try_strptime(trim(layoff_date), '%Y-%m-%dT%H:%M:%SZ')) AS date
  FROM layoffs
)
SELECT company, industry, country, stage, funds_raised_millions, total_laid_off, percentage_laid_off, date,
       CAST(year(date) AS INTEGER) AS year, CAST(date_trunc('month', date) AS DATE) AS month_period,
       strftime(date, '%Y-%m') AS year_month
FROM parsed
WHERE date >= TIMESTAMP '2020-01-01' AND date <= TIMESTAMP '2025-12-31'
  AND (total_laid_off IS NULL OR total_laid_off >= 0)
"""

LAYOFFS_BY_INDUSTRY_SQL = f"""
WITH h AS ({HARMONIZED_LAYOFFS_SQL})
SELECT industry, CAST(coalesce(sum(total_laid_off), 0) AS DOUBLE) AS total, count(*) AS rounds
FROM h WHERE industry IS NOT NULL GROUP BY industry
"""

MONTHLY_LAYOFFS_SQL = f"""
WITH h AS ({HARMONIZED_LAYOFFS_SQL})
SELECT month_period, year_month, CAST(coalesce(sum(total_laid_off), 0) AS DOUBLE) AS total, count(*) AS rounds
FROM h GROUP BY month_period, year_month
"""

LAYOFFS_BY_YEAR_SQL = f"""
WITH h AS ({HARMONIZED_LAYOFFS_SQL})
SELECT dimension, label, year, CAST(coalesce(sum(total_laid_off), 0) AS DOUBLE) AS total, count(*) AS rounds
FROM (SELECT 'company' AS dimension, company AS label, year, total_laid_off FROM h
      UNION ALL SELECT 'country', country, year, total_laid_off FROM h
      UNION ALL SELECT 'industry', industry, year, total_laid_off FROM h)
WHERE label IS NOT NULL GROUP BY dimension, label, year
"""

LAYOFF_DASHBOARD_SLICE_SQL = f"""
WITH h AS ({HARMONIZED_LAYOFFS_SQL}),
g AS (SELECT company AS label, CAST(coalesce(sum(total_laid_off), 0) AS DOUBLE) AS total
      FROM h WHERE company IS NOT NULL GROUP BY company)
SELECT CAST(row_number() OVER (ORDER BY total DESC, label ASC) AS INTEGER) AS rank, label, total
FROM g ORDER BY total DESC, label ASC LIMIT 10
"""

FUNDS_VS_LAYOFFS_POINTS_SQL = f"""
WITH h AS ({HARMONIZED_LAYOFFS_SQL})
SELECT funds_raised_millions, total_laid_off, stage FROM h
WHERE funds_raised_millions IS NOT NULL AND total_laid_off IS NOT NULL
"""

LAYOFF_FILTER_OPTIONS_SQL = f"""
WITH h AS ({HARMONIZED_LAYOFFS_SQL})
SELECT DISTINCT 'industry' AS field, industry AS value FROM h WHERE industry IS NOT NULL
UNION SELECT DISTINCT 'country', country FROM h WHERE country IS NOT NULL
UNION SELECT DISTINCT 'stage', stage FROM h WHERE stage IS NOT NULL
"""

LAYOFF_CORRELATION_MATRIX_SQL = f"""
WITH h AS ({HARMONIZED_LAYOFFS_SQL}),
cols AS (SELECT * FROM (VALUES ('total_laid_off', 1), ('percentage_laid_off', 2), ('funds_raised_millions', 3)) t(name, i)),
long AS (
  SELECT row_number() OVER () AS rid, total_laid_off AS v1, percentage_laid_off AS v2, funds_raised_millions AS v3 FROM h
),
pairs AS (
  SELECT a.name AS a, b.name AS b,
         CASE a.i WHEN 1 THEN v1 WHEN 2 THEN v2 ELSE v3 END AS x,
         CASE b.i WHEN 1 THEN v1 WHEN 2 THEN v2 ELSE v3 END AS y
  FROM long, cols a, cols b
)
SELECT a, b,
  CASE WHEN count(x) FILTER (WHERE y IS NOT NULL) < 2 OR var_pop(x) FILTER (WHERE y IS NOT NULL) = 0
            OR var_pop(y) FILTER (WHERE x IS NOT NULL) = 0 THEN NULL
       WHEN a = b THEN 1.0
       ELSE greatest(-1.0, least(1.0, corr(y, x))) END AS r,
  count(x) FILTER (WHERE y IS NOT NULL) AS n
FROM pairs GROUP BY a, b
"""

LAYOFF_INSIGHTS_SQL = f"""
WITH h AS ({HARMONIZED_LAYOFFS_SQL}),
tot AS (SELECT 'total' AS section, 1 AS rank, CAST(NULL AS VARCHAR) AS label,
               CAST(coalesce(sum(total_laid_off), 0) AS DOUBLE) AS value FROM h),
pm AS (SELECT 'peak_month' AS section, 1 AS rank, year_month AS label, CAST(coalesce(sum(total_laid_off), 0) AS DOUBLE) AS value
       FROM h WHERE year_month IS NOT NULL GROUP BY year_month ORDER BY value DESC, label LIMIT 1),
py AS (SELECT 'peak_year' AS section, 1 AS rank, CAST(year AS VARCHAR) AS label, CAST(coalesce(sum(total_laid_off), 0) AS DOUBLE) AS value
       FROM h WHERE year IS NOT NULL GROUP BY year ORDER BY value DESC, label LIMIT 1),
ranked AS (
  SELECT section, label, value, row_number() OVER (PARTITION BY section ORDER BY value DESC, label) AS rank FROM (
    SELECT 'industry' AS section, industry AS label, CAST(coalesce(sum(total_laid_off), 0) AS DOUBLE) AS value FROM h WHERE industry IS NOT NULL GROUP BY industry
    UNION ALL SELECT 'country', country, CAST(coalesce(sum(total_laid_off), 0) AS DOUBLE) FROM h WHERE country IS NOT NULL GROUP BY country
    UNION ALL SELECT 'stage', stage, CAST(coalesce(sum(total_laid_off), 0) AS DOUBLE) FROM h WHERE stage IS NOT NULL GROUP BY stage
    UNION ALL SELECT 'company', company, CAST(coalesce(sum(total_laid_off), 0) AS DOUBLE) FROM h WHERE company IS NOT NULL GROUP BY company)),
tops AS (SELECT section, CAST(rank AS INTEGER) AS rank, label, value FROM ranked
         WHERE rank <= CASE WHEN section = 'company' THEN 10 ELSE 5 END),
c AS (SELECT 'correlation' AS section, 1 AS rank, CAST(NULL AS VARCHAR) AS label,
             CASE WHEN count(*) FILTER (WHERE total_laid_off IS NOT NULL AND funds_raised_millions IS NOT NULL) >= 3
                   AND var_pop(total_laid_off) FILTER (WHERE funds_raised_millions IS NOT NULL) > 0
                   AND var_pop(funds_raised_millions) FILTER (WHERE total_laid_off IS NOT NULL) > 0
                  THEN corr(total_laid_off, funds_raised_millions) END AS value FROM h),
allrows AS (SELECT * FROM tot UNION ALL SELECT * FROM pm UNION ALL SELECT * FROM py UNION ALL SELECT * FROM tops
            UNION ALL SELECT * FROM c)
SELECT section, CAST(rank AS INTEGER) AS rank, label, value,
  CASE WHEN value IS NULL THEN '—'
       WHEN section = 'correlation' THEN printf('%.3f', value)
       ELSE format('{{:,}}', CAST(trunc(value) AS BIGINT)) END AS display
FROM allrows
"""

COMPANY_LAYOFF_ROUNDS_SQL = f"""
WITH h AS (SELECT DISTINCT * REPLACE (lower(company) AS company) FROM ({HARMONIZED_LAYOFFS_SQL}) WHERE company <> ''),
d AS (SELECT company, CAST(date AS DATE) AS day, coalesce(sum(total_laid_off), 0) AS laid_off FROM h GROUP BY ALL)
SELECT company, day, CAST(row_number() OVER w AS INTEGER) AS round, laid_off, day - lag(day) OVER w AS days_since,
       sum(laid_off) OVER w AS running_total
FROM d WINDOW w AS (PARTITION BY company ORDER BY day)
"""

LAYOFF_REJECTS_SQL = r"""
WITH v AS (
  SELECT 'laid_off' AS field, trim(laid_off) AS value FROM layoffs
  UNION ALL SELECT 'percent_laid_off', trim(percent_laid_off) FROM layoffs
  UNION ALL SELECT 'layoff_date', trim(layoff_date) FROM layoffs
  UNION ALL SELECT 'funds_raised_usd_m', CASE WHEN NOT isnan(funds_raised_usd_m) THEN 'known' END FROM layoffs),
p AS (SELECT *, CASE WHEN regexp_full_match(value, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(value AS DOUBLE) END AS number,
             coalesce(try_strptime(value, '%Y-%m-%d'), try_strptime(value, '%m/%d/%Y'), try_strptime(value, '%Y-%m-%dT%H:%M:%SZ')) AS date FROM v),
r AS (SELECT *, CASE WHEN coalesce(value, '') = '' THEN 'missing'
                     WHEN field = 'layoff_date' AND date IS NULL THEN 'unreadable'
                     WHEN field = 'layoff_date' AND (date < TIMESTAMP '2020-01-01' OR date > TIMESTAMP '2025-12-31') THEN 'range'
                     WHEN field LIKE '%laid_off' AND number IS NULL THEN 'unreadable'
                     WHEN field = 'laid_off' AND number < 0 THEN 'negative' END AS reason FROM p)
SELECT field, reason, nullif(value, '') AS value, count(*) AS rows, field = 'layoff_date' OR reason = 'negative' AS drops_row
FROM r WHERE reason IS NOT NULL GROUP BY ALL
"""
