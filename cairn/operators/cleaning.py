"""Cleaning and encoding: placeholders to NULL, constant and statistical fills,
proportional imputation, outlier replacement, scaling, standardizing and the
indicator and ordinal encodings.

Steps that learn from the data (a mode, fences, ranges, level lists, shares,
means) compute a bounded handful of numbers with one Spark aggregate and apply
them as literals, so a chain of steps does not re-run the plans before it and
the plan does not grow with every step. Level lists are categories, not rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions.scalars import map_values, unit_hash
from cairn.operators.aggregates import with_one_row
from cairn.operators.ranking import exact_quantiles

# Levels of one column that are gathered as a category list, about.
MOST_LEVELS = 10_000


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def sentinel_to_null(df: DataFrame, col: str, tokens: Sequence[str]) -> DataFrame:
    """``col`` with every value among ``tokens`` (exact match) turned into NULL."""
    return df.withColumn(col, F.when(~_c(col).isin(list(tokens)), _c(col)))


def fill_constant(df: DataFrame, values: Mapping[str, object], also: Sequence[str] = ()) -> DataFrame:
    """Fill NULLs per column with the given constants; values listed in ``also`` (such
    as blank text) are replaced too."""
    out = {}
    for c, v in values.items():
        hit = _c(c).isNull()
        if also:
            hit = hit | _c(c).isin(list(also))
        out[c] = F.when(hit, F.lit(v)).otherwise(_c(c))
    return df.withColumns(out)


def mode_of(df: DataFrame, col: str, exclude: Sequence = ()):
    """Most frequent non-null value of ``col`` (lowest on ties), ignoring ``exclude``."""
    c = _c(col)
    row = df.where(c.isNotNull() & ~c.isin(list(exclude))).groupBy(c.alias("__v")).agg(
        F.count(F.lit(1)).alias("__n")).orderBy(F.desc("__n"), F.asc("__v")).limit(1).collect()
    return row[0]["__v"] if row else None


def impute_mode(df: DataFrame, col: str, tokens: Sequence = (), fill_null: bool = True) -> DataFrame:
    """Replace ``tokens`` (and NULL, with ``fill_null``) by the most frequent other value."""
    mode = mode_of(df, col, exclude=tokens)
    hit = _c(col).isin(list(tokens)) if tokens else F.lit(False)
    if fill_null:
        hit = F.coalesce(hit, F.lit(False)) | _c(col).isNull()
    return df.withColumn(col, F.when(hit, F.lit(mode)).otherwise(_c(col)))


def impute_mean(df: DataFrame, cols: Sequence[str] | str) -> DataFrame:
    """Fill NULLs of each numeric column with its mean (NULL stays when all are NULL)."""
    cols = [cols] if isinstance(cols, str) else list(cols)
    means = df.agg(*[F.avg(_c(c)).alias(f"__m{i}") for i, c in enumerate(cols)])
    return with_one_row(df, means).withColumns(
        {c: F.coalesce(_c(c), F.col(f"__m{i}")) for i, c in enumerate(cols)}).drop(
        *[f"__m{i}" for i in range(len(cols))])


def impute_by_group(df: DataFrame, col: str, by: str, values: Mapping, default: float) -> DataFrame:
    """Fill NULLs of ``col`` with a constant chosen by the value of ``by``."""
    return df.withColumn(col, F.coalesce(_c(col), map_values(_c(by), values, default)))


def impute_proportional(df: DataFrame, col: str, token: str, key: str, seed: int = 3,
                        flag: str | None = "imputed") -> DataFrame:
    """Replace each ``token`` value by a level drawn with probability equal to its share
    among rows holding a real level, from a seeded hash of ``key`` (the same draw on
    every run and partitioning). ``flag`` marks the replaced rows."""
    shares = df.where(_c(col).isNotNull() & (_c(col) != token)).groupBy(_c(col).alias("__v")).agg(
        F.count(F.lit(1)).alias("__n")).orderBy("__v").collect()
    total = sum(r["__n"] for r in shares)
    u = unit_hash(seed, _c(key))
    draw = F.lit(None).cast("string")
    cum = 0.0
    chain = None
    for i, r in enumerate(shares):
        cum += r["__n"] / total
        bound = 1.0 if i == len(shares) - 1 else cum
        chain = F.when(u < bound, F.lit(r["__v"])) if chain is None else chain.when(u < bound, F.lit(r["__v"]))
    if chain is not None:
        draw = chain.otherwise(F.lit(shares[-1]["__v"]))
    is_token = F.coalesce(_c(col) == token, F.lit(False))
    replaced = {col: F.when(is_token, draw).otherwise(_c(col))}
    if flag:
        replaced[flag] = is_token
    return df.withColumns(replaced)


def long_form(df: DataFrame, cols: Sequence[str], key: str = "column", value: str = "value") -> DataFrame:
    """(column, value) rows, one per input row and column, values as double."""
    return df.select(F.explode(F.array(*[F.struct(F.lit(c).alias(key), _c(c).cast("double").alias(value))
                                         for c in cols])).alias("__e")).select("__e.*")


def iqr_fences(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """(column, q1, q3, lower, upper) per numeric column, exact linear-interpolated quartiles."""
    q = exact_quantiles(long_form(df, cols), ["column"], "value", [0.25, 0.75], ["q1", "q3"])
    iqr = F.col("q3") - F.col("q1")
    return q.select("column", "q1", "q3", (F.col("q1") - k * iqr).alias("lower"), (F.col("q3") + k * iqr).alias("upper"))


def replace_outliers(df: DataFrame, cols: Sequence[str], k: float = 1.5, replacement: str = "q3") -> DataFrame:
    """Values strictly outside the IQR fences become the column's ``replacement``
    quartile ('q1' or 'q3'); columns come out as double."""
    fences = {r["column"]: r for r in iqr_fences(df, cols, k).collect()}
    capped = {}
    for c in cols:
        f = fences.get(c)
        v = _c(c).cast("double")
        capped[c] = v if f is None else F.when((v < f["lower"]) | (v > f["upper"]), F.lit(f[replacement])).otherwise(v)
    return df.withColumns(capped)


def min_max_scale(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(x - min) / (max - min) per column; a constant or empty column becomes NULL."""
    rng = df.agg(*[F.min(_c(c)).alias(f"min_{i}") for i, c in enumerate(cols)],
                 *[F.max(_c(c)).alias(f"max_{i}") for i, c in enumerate(cols)]).first()
    scaled = {}
    for i, c in enumerate(cols):
        lo, hi = rng[f"min_{i}"], rng[f"max_{i}"]
        scaled[c] = (_c(c) - F.lit(lo)) / F.lit(hi - lo) if lo is not None and hi != lo else F.lit(None).cast("double")
    return df.withColumns(scaled)


def standardize(df: DataFrame, cols: Sequence[str], suffix: str = "_z") -> DataFrame:
    """Add ``<col><suffix>`` = (x - mean) / sample deviation; NULL stays NULL, and a
    column with zero or undefined deviation gives NULL throughout."""
    stats = df.agg(*[F.avg(_c(c)).alias(f"__m{i}") for i, c in enumerate(cols)],
                   *[F.stddev_samp(_c(c)).alias(f"__s{i}") for i, c in enumerate(cols)])
    z = {f"{c}{suffix}": F.when(F.col(f"__s{i}") > 0, (_c(c) - F.col(f"__m{i}")) / F.col(f"__s{i}"))
         for i, c in enumerate(cols)}
    return with_one_row(df, stats).withColumns(z).drop(*[f"__m{i}" for i in range(len(cols))],
                                                       *[f"__s{i}" for i in range(len(cols))])


def fit_levels(df: DataFrame, cols: Sequence[str], most: int = MOST_LEVELS) -> dict[str, list]:
    """Sorted distinct non-null levels per column, one aggregate for all columns.
    A column with clearly more than ``most`` levels, such as an id, raises an error before any are gathered."""
    if not cols:
        return {}
    counts = df.agg(*[F.approx_count_distinct(_c(c)).alias(f"__n{i}") for i, c in enumerate(cols)]).first()
    for c, n in zip(cols, counts):
        if n > 1.2 * most:
            raise ValueError(f"Column {c} has about {n} levels, more than {most}")
    row = df.agg(*[F.array_sort(F.collect_set(_c(c))).alias(f"__l{i}") for i, c in enumerate(cols)]).first()
    return {c: list(row[f"__l{i}"]) for i, c in enumerate(cols)}


def indicator_columns(levels: Mapping[str, Sequence], drop_first: bool = False) -> list[Column]:
    """0/1 column ``<col>_<level>`` per level (without the first with ``drop_first``);
    NULL and unseen levels give 0 in every column of their source."""
    out = []
    for c, lv in levels.items():
        for v in (list(lv)[1:] if drop_first else lv):
            out.append(F.coalesce((_c(c) == F.lit(v)).cast("int"), F.lit(0)).alias(f"{c}_{v}"))
    return out


def one_hot_fitted(df: DataFrame, levels: Mapping[str, Sequence], drop_first: bool = False,
                   keep_source: bool = True) -> DataFrame:
    """Indicator columns for levels learned elsewhere (such as on training rows), so
    that scored rows get the training layout; unseen levels are all zeros."""
    kept = [c for c in df.columns if keep_source or c not in levels]
    return df.select(*[_c(c) for c in kept], *indicator_columns(levels, drop_first))


def one_hot_drop_first(df: DataFrame, levels: Mapping[str, Sequence]) -> DataFrame:
    """Indicators without each column's first sorted level; the source columns go."""
    return one_hot_fitted(df, levels, drop_first=True, keep_source=False)


def multi_hot(tags: Column, vocabulary: Sequence[str]) -> Column:
    """An int array with 1 where the word is among ``tags`` (an array), 0 otherwise or
    when ``tags`` is NULL, in vocabulary order."""
    if not vocabulary:
        return F.array().cast("array<int>")
    return F.array(*[F.coalesce(F.array_contains(tags, F.lit(w)), F.lit(False)).cast("int") for w in vocabulary])


def ordinal_encode(c: Column, levels: Mapping[str, int]) -> Column:
    """The code of each listed level; NULL for anything else."""
    expr = None
    for level, code in levels.items():
        expr = F.when(c == F.lit(level), F.lit(code)) if expr is None else expr.when(c == F.lit(level), F.lit(code))
    return (expr if expr is not None else F.lit(None)).cast("int")
