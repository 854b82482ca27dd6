"""Column-level scalar functions: parsing, flags, tokens, dates and formatting.

All of them return ``Column`` expressions built from Spark's built-in functions,
so they stay inside whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

# A plain decimal number, optionally signed, optionally with an exponent.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

# Lower-cased texts that count as "true" for a free-text flag.
TRUE_TOKENS = ("true", "1", "yes", "y", "remote", "t")

# Date layouts accepted for free-text dates, tried in this order.
DEFAULT_DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy", "yyyy-MM-dd'T'HH:mm:ss'Z'")

# Machine epsilon of a 64-bit float.
MACHINE_EPSILON = 2.220446049250313e-16


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quote_regex(text: str) -> str:
    return "\\Q" + text + "\\E"


def strip_text(c) -> Column:
    """Cast to string and remove outer white space (tabs and Unicode spaces too)."""
    return F.regexp_replace(_col(c).cast("string"), r"(?U)^\s+|\s+$", "")


def to_numeric(c, dtype: DataType | None = None) -> Column:
    """A double, or NULL when the value is not a plain number.

    Text is stripped and must match a plain decimal number, so ``unknown``,
    ``1,234``, ``15%``, blanks and ``1d`` give NULL. NaN gives NULL. When the
    column is already numeric (``dtype``), it is cast directly.
    """
    c = _col(c)
    if isinstance(dtype, NumericType):
        v = c.cast("double")
        return F.when(~F.isnan(v), v)
    s = strip_text(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def token_flag(c, dtype: DataType | None = None, tokens: Iterable[str] = TRUE_TOKENS) -> Column:
    """True when the untrimmed lower-cased text is a true token or the number 1.

    Anything else, NULL included, is false. Leading or trailing spaces make a
    token false (`` yes`` is false), while ``1.0`` is true because it is 1.
    """
    c = _col(c)
    if dtype is not None and dtype.typeName() == "boolean":
        return F.coalesce(c, F.lit(False))
    if isinstance(dtype, NumericType):
        return F.coalesce(c.cast("double") == 1.0, F.lit(False))
    s = c.cast("string")
    as_number = F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))
    return F.coalesce(F.lower(s).isin(list(tokens)) | (as_number == 1.0), F.lit(False))


def truthy_flag(c, dtype: DataType | None = None, null_as: int = 0) -> Column:
    """0/1 flag: trimmed ``true``/``false`` in any case are literal; other text is 1.

    Blank text is 0, non-zero numbers are 1, and NULL is ``null_as``.
    """
    c = _col(c)
    if dtype is not None and dtype.typeName() == "boolean":
        return F.coalesce(c.cast("int"), F.lit(null_as))
    if isinstance(dtype, NumericType):
        return F.when(c.isNull(), F.lit(null_as)).when(c == 0, F.lit(0)).otherwise(F.lit(1))
    s = F.lower(strip_text(c))
    return (
        F.when(c.isNull(), F.lit(null_as))
        .when(s == "false", F.lit(0))
        .when(s == "true", F.lit(1))
        .when(s == "", F.lit(0))
        .otherwise(F.lit(1))
    )


def split_tokens(c, sep: str = "|") -> Column:
    """Array of the stripped, non-blank tokens of ``c``; NULL text gives NULL."""
    parts = F.split(_col(c), _quote_regex(sep))
    stripped = F.transform(parts, lambda x: F.regexp_replace(x, r"(?U)^\s+|\s+$", ""))
    return F.filter(stripped, lambda x: x != "")


def last_token(c, sep: str = ",") -> Column:
    """The last non-blank stripped token; the text itself when there is none; NULL stays NULL."""
    c = _col(c)
    return F.when(c.isNotNull(), F.coalesce(F.try_element_at(split_tokens(c, sep), F.lit(-1)), c.cast("string")))


def first_token(c, sep: str = "|", default: str = "Unknown") -> Column:
    """The first token, stripped; ``default`` when NULL or blank (no move to the second)."""
    head = strip_text(F.substring_index(_col(c), sep, 1))
    return F.coalesce(F.nullif(head, F.lit("")), F.lit(default))


def parse_timestamp(c, formats: Iterable[str] = DEFAULT_DATE_FORMATS, dtype: DataType | None = None) -> Column:
    """Lenient parse to a zone-less timestamp; NULL when no format fits.

    Numeric columns are epoch seconds. Text is stripped and tried against each
    format; a trailing literal ``Z`` (UTC) keeps its wall clock.
    """
    c = _col(c)
    if isinstance(dtype, NumericType):
        return F.timestamp_seconds(c.cast("long")).cast("timestamp_ntz")
    if dtype is not None and dtype.typeName() in ("timestamp", "timestamp_ntz", "date"):
        return c.cast("timestamp_ntz")
    s = strip_text(c)
    parsed = [F.try_to_timestamp(s, F.lit(fmt)) for fmt in formats]
    return F.coalesce(*parsed).cast("timestamp_ntz")


def combine_date_time(d, t, fmt: str = "MM/dd/yyyy H:mm") -> Column:
    """One zone-less timestamp from a date text and a time text."""
    return F.try_to_timestamp(F.concat_ws(" ", _col(d), _col(t)), F.lit(fmt)).cast("timestamp_ntz")


def date_parts(ts) -> dict[str, Column]:
    """Year, month, hour, first day of the month and ``yyyy-MM`` of a timestamp."""
    ts = _col(ts)
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "hour": F.hour(ts),
        "month_period": F.trunc(ts.cast("date"), "month"),
        "year_month": F.date_format(ts, "yyyy-MM"),
    }


def map_values(c, mapping: Mapping, default=None) -> Column:
    """Constant lookup through a literal map; ``default`` for absent keys and NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    looked_up = F.try_element_at(F.create_map(*pairs), _col(c))
    return looked_up if default is None else F.coalesce(looked_up, F.lit(default))


def clip(c, lo: float | None = None, hi: float | None = None) -> Column:
    c = _col(c)
    if lo is not None:
        c = F.greatest(c, F.lit(lo))
    if hi is not None:
        c = F.least(c, F.lit(hi))
    return c


def weighted_score(terms: Iterable[tuple]) -> Column:
    """Sum of ``weight * clip(coalesce(value, fill) / scale, lo, hi)`` over the terms.

    Each term is ``(column, weight, scale, lo, hi, fill)``.
    """
    total = None
    for column, weight, scale, lo, hi, fill in terms:
        v = F.coalesce(_col(column).cast("double"), F.lit(float(fill)))
        part = F.lit(float(weight)) * clip(v / F.lit(float(scale)), lo, hi)
        total = part if total is None else total + part
    return total


def format_measure(c, decimals: int = 0, missing: str = "—") -> Column:
    """Text for a report: whole numbers truncated toward zero with comma separators,
    or fixed decimals; an em dash when missing."""
    c = _col(c)
    if decimals == 0:
        shown = F.format_number(c.cast("long"), 0)
    else:
        shown = F.format_number(c, decimals)
    return F.coalesce(shown, F.lit(missing))


def safe_corr(a, b) -> Column:
    """Pearson's correlation on complete pairs; NULL when undefined (fewer than two
    pairs or a constant side) instead of a division error."""
    a, b = _col(a), _col(b)
    r = F.try_divide(F.regr_sxy(a, b), F.sqrt(F.regr_sxx(a, b) * F.regr_syy(a, b)))
    # Clamp rounding overshoot; greatest/least skip NULLs, so keep NULL explicitly.
    return F.when(r.isNotNull(), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def unit_hash(seed, key) -> Column:
    """A reproducible uniform number in [0, 1) from a seed and a key.

    The first 8 hex digits of ``md5('seed:key')`` over 2^32; the same in any
    engine with md5, and independent of partitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
