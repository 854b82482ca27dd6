"""Column naming, alias resolution and column arrangement.

All of these are decided from ``df.schema`` while the plan is built, except
``first_populated``, which needs one aggregate pass to learn which candidate
columns hold any value.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def snake_name(name: str) -> str:
    """The runs of letters a-z and digits in a name, lower-cased, with '_' between them."""
    return "_".join(re.findall("[a-z0-9]+", name.lower()))


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column with ``snake_name``; raise if two names collide."""
    names = [snake_name(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"Column names collide after normalizing: {names}")
    return df.toDF(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str] | None = None, lower: bool = False) -> DataFrame:
    """Lower-case all names and/or rename some."""
    if lower:
        df = df.toDF(*[c.lower() for c in df.columns])
    if mapping:
        df = df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})
    return df


def alias_columns(columns: Sequence[str], aliases: Mapping[str, Sequence[str]]) -> dict[str, str]:
    """For each standard name the column that stands for it: the earliest of its aliases among ``columns``.

    Names without any are left out. Aliases are case-sensitive.
    """
    present = {target: [alias for alias in candidates if alias in columns] for target, candidates in aliases.items()}
    return {target: found[0] for target, found in present.items() if found}


def resolve_aliases(df: DataFrame, aliases: Mapping[str, Sequence[str]]) -> DataFrame:
    """Give the columns that stand for standard names these names; other columns stay."""
    return df.withColumnsRenamed({column: target for target, column in alias_columns(df.columns, aliases).items()})


def first_populated(df: DataFrame, aliases: Mapping[str, Sequence[str]]) -> dict[str, str | None]:
    """For each target, the first candidate column that exists and holds any non-null value.

    The column is taken whole: this is not a row-wise coalesce. When a target has
    only one candidate present there is nothing to choose and no data is read;
    otherwise one aggregate over all contested candidates decides every target.
    """
    present = {t: [c for c in cands if c in df.columns] for t, cands in aliases.items()}
    contested = sorted({c for cands in present.values() if len(cands) > 1 for c in cands})
    counts = {}
    if contested:
        row = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(contested)]).first()
        counts = {c: row[f"n{i}"] for i, c in enumerate(contested)}
    result = {}
    for target, cands in present.items():
        if not cands:
            result[target] = None
        elif len(cands) == 1:
            result[target] = cands[0]
        else:
            result[target] = next((c for c in cands if counts[c] > 0), None)
    return result
