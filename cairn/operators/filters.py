"""Row filters. Each is a single ``filter`` that Catalyst can push toward the scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL in any column, or in any of ``subset``."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def filter_in(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Keep listed levels; NULL is dropped."""
    return df.where(F.col(col).isin(list(values)))


def filter_blank(df: DataFrame, col: str, keep: bool = False) -> DataFrame:
    """Remove (or, with ``keep``, show only) rows whose text is empty; NULL counts as empty."""
    blank = F.coalesce(F.col(col).cast("string"), F.lit("")) == ""
    return df.where(blank if keep else ~blank)


def filter_dates(df: DataFrame, col: str, lo: str = "2020-01-01", hi: str = "2025-12-31") -> DataFrame:
    """Inclusive range where ``hi`` means midnight at the start of that day; NULL dropped."""
    c = F.col(col)
    return df.where((c >= F.lit(lo).cast("timestamp_ntz")) & (c <= F.lit(hi).cast("timestamp_ntz")))


def filter_non_negative(df: DataFrame, col: str) -> DataFrame:
    """Drop negative values and keep NULL."""
    c = F.col(col)
    return df.where(c.isNull() | (c >= 0))


def slice_by(df: DataFrame, **selections) -> DataFrame:
    """Optional equality filters: a ``None`` selection switches that filter off."""
    for col, value in selections.items():
        if value is not None:
            df = df.where(F.col(col) == F.lit(value))
    return df


def drop_duplicate_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep one copy of rows equal in every column (or in ``subset``); NULLs compare equal."""
    return df.dropDuplicates(list(subset)) if subset else df.dropDuplicates()
