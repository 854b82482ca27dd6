"""Embeddings as vectors of whole numbers, whose sums and products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Vectors with larger entries are left out, so that sums of whole numbers stay exact.
MOST = 2.0**40


def whole_steps(embedding: str, steps: int) -> Column:
    """The entries of a vector times ``steps``, rounded down; null if the vector or an entry is null, not finite or above MOST."""
    finite = F.forall(embedding, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < MOST))
    return F.when(finite, F.transform(embedding, lambda c: F.floor(c.cast("double") * steps)))


def of_common_length(rows: DataFrame) -> DataFrame:
    """The rows whose vector ``x`` is neither null nor empty and as long as most others; of equally common lengths, the smaller."""
    rows = rows.where("x IS NOT NULL AND size(x) > 0")
    common = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("x") == (common["size"] if common else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length, as rows."""
    return column.flatten().to_numpy().reshape(len(column), -1 if len(column) else 0)
