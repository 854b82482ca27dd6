"""Whitening of embeddings: their leading principal components, each scaled to unit variance.

The eigenvalues of the covariance are found by slicing the spectrum. By Sylvester's law the
signs of the pivots of an LDL' factorization of ``covariance - shift`` tell how many eigenvalues
lie above the shift. Halving intervals by these counts isolates every leading eigenvalue,
Rayleigh quotient iteration then converges to it cubically with its vector, and two more counts,
just above and just below, certify that it is the eigenvalue of that number.

Reflections first bring the covariance to a tridiagonal form with the same eigenvalues. There
a factorization takes one step per dimension and is stable without exchanging rows.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.vectors import matrix, of_common_length, whole_steps
from cairn.session import fresh_location

COMPONENTS = 16
STEPS, OFFSET = 64, 1_000_000
# Eigenvalues below this share of the largest one are rounding errors of zero.
LEAST_SHARE = 1e-11


class Whitening(NamedTuple):
    """What is learned from distinct vectors: their number and sums, components (one per row) and eigenvalues."""

    n: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    total_variance: float
    identity_error: float


def _tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of a symmetric one."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        size = mirror @ mirror
        if size > 0:
            rows = a[k + 1 :, k:]
            rows -= np.outer(mirror, 2 / size * (mirror @ rows))
            columns = a[k:, k + 1 :]
            columns -= np.outer(2 / size * (columns @ mirror), mirror)
    return a.diagonal().copy(), a.diagonal(-1).copy()


def _count_above(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie above each shift: the positive pivots of the shifted matrix's LDL' factorization."""
    least = np.finfo(float).tiny / np.finfo(float).eps * max(1.0, np.max(beside**2, initial=0))
    pivot = diagonal[0] - shifts
    above = (pivot > 0).astype(int)
    for a, b in zip(diagonal[1:], beside):
        pivot = a - shifts - b * b / np.where(np.abs(pivot) < least, -least, pivot)
        above += pivot > 0
    return above


def leading_eigenpairs(matrix: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The n largest eigenvalues of a symmetric matrix, falling, and their unit vectors as rows.

    Equal eigenvalues get vectors at right angles to each other.
    """
    n = min(n, len(matrix))
    if not matrix.any():
        return np.zeros(n), np.eye(n, len(matrix))
    diagonal, beside = _tridiagonal(matrix)
    reach = np.abs(matrix).sum(axis=1).max()
    rounding = 4 * len(matrix) * np.finfo(float).eps * reach
    low, high = np.full(n, -reach - rounding), np.full(n, reach + rounding)
    number = np.arange(1, n + 1)

    def halve() -> None:
        middle = (low + high) / 2
        above = _count_above(diagonal, beside, middle) >= number
        low[above], high[~above] = middle[above], middle[~above]

    def isolated() -> np.ndarray:
        counts = _count_above(diagonal, beside, np.concatenate([low, high]))
        return (counts[:n] == number) & (counts[n:] == number - 1)

    while not np.all(isolated() | (high - low <= rounding)):
        halve()
    values, vectors = np.empty(n), np.zeros((n, len(matrix)))
    start = np.random.default_rng(1).normal(size=(n, len(matrix)))
    for k in range(n):
        while True:
            value, vector = _rayleigh(matrix, (low[k] + high[k]) / 2, start[k], vectors[:k], rounding)
            sides = _count_above(diagonal, beside, np.array([value + rounding, value - rounding]))
            if sides[0] <= k < sides[1] or high[k] - low[k] <= np.spacing(reach):
                break
            halve()
        values[k], vectors[k] = value, vector
    return values, vectors


def _rayleigh(matrix: np.ndarray, shift: float, vector: np.ndarray, found: np.ndarray, rounding: float) -> tuple[float, np.ndarray]:
    """An eigenvalue near a shift and its vector, at right angles to the vectors already found."""
    one, converged = np.eye(len(matrix)), False
    for step in range(50):
        try:
            vector = np.linalg.solve(matrix - shift * one, vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (shift + rounding) * one, vector)
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - found.T @ (found @ vector)
        vector = vector / np.linalg.norm(vector)
        value = vector @ matrix @ vector
        if converged:
            break
        # One more step takes the vector from a small error to the last digit.
        converged = np.linalg.norm(matrix @ vector - value * vector) <= rounding
        # The middle of the interval brings the vector near; only then is its own quotient the better shift.
        shift = value if step else shift
    return value, vector


def _summed(vectors: DataFrame, function: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of a matrix that is made of each batch of vectors. Tasks send one matrix each, the driver gets their sum."""

    def sums(batches):
        total = None
        for batch in batches:
            if len(batch):
                part = function(matrix(batch["x"]))
                total = part if total is None else total + part
        if total is not None:
            row, column = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(column), pa.array(total.ravel())], ["i", "j", "part"])

    parts = vectors.select("x").mapInArrow(sums, f"i bigint, j bigint, part {kind}")
    found = parts.groupBy("i", "j").agg(F.sum("part").alias("total")).toPandas()
    total = np.zeros((found["i"].max() + 1, found["j"].max() + 1), found["total"].dtype)
    total[found["i"], found["j"]] = found["total"]
    return total


def learn_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn from the distinct vectors of whole numbers in column ``x``; None if there are none.

    Everything that grows with the table stays on the executors. The driver gets sums and a
    covariance, whose size depends only on the number of dimensions.
    """
    location = fresh_location(vectors.sparkSession, "distinct-vectors")
    vectors.select("x").distinct().write.parquet(location)
    distinct = vectors.sparkSession.read.parquet(location)
    n = distinct.count()
    if not n:
        return None
    sums = _summed(distinct, lambda x: x.sum(axis=0, keepdims=True), "bigint")[0]
    mean = sums / n

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    covariance = _summed(distinct, products, "double") / n
    values, axes = leading_eigenpairs(covariance, components)
    real = values > LEAST_SHARE * values[0]
    values, axes = values[real], axes[real]
    error = 0.0
    if len(values):
        scaled = (axes / np.sqrt(values)[:, None]).T

        def whitened_products(x: np.ndarray) -> np.ndarray:
            white = (x - mean) @ scaled
            return white.T @ white

        error = float(np.abs(_summed(distinct, whitened_products, "double") / n - np.eye(len(values))).max())
    return Whitening(n, [int(s) for s in sums], axes, values, float(np.trace(covariance)), error)


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vec_id`` and its whitened components, one row for each, numbered from 1 by falling variance.

    Vectors are taken in steps of 1/64. The mean and the components come from the distinct
    vectors, so that copies don't count more than others. Also returns ``n``, the number of
    those; ``deviation``, the exact sum over all dimensions of (n * entry - sum)^2 as a
    decimal, null beyond 38 digits; ``explained``, the component's share of the variance; and ``identity_error``, how
    far the covariance of the whitened distinct vectors is from the identity, at most.

    Rows whose vector is null, empty, or holds a null or an entry that is not finite (or beyond
    2^40) are left out, and so are vectors shorter or longer than most. Repeated rows and null ids are returned as they
    come. Components without variance can't be scaled and are left out: fewer distinct vectors than
    components give fewer rows, and a single one, or an empty table, gives none.
    """
    steps = F.transform(whole_steps("embedding", STEPS), lambda c: c + OFFSET)
    rows = of_common_length(embeddings.select("vec_id", steps.alias("x")))
    model = learn_whitening(rows, components)
    schema = "vec_id bigint, deviation decimal(38,0), white array<double>"
    if model is None:
        return embeddings.sparkSession.createDataFrame(
            [], "vec_id bigint, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
        )
    mean = np.array(model.sums) / model.n
    scaled = (model.components / np.sqrt(model.eigenvalues)[:, None]).T

    def project(batches):
        for batch in batches:
            if not len(batch):
                continue
            x = matrix(batch["x"])
            # Whole numbers of any size: n times an entry soon exceeds 64 bits.
            apart = x.astype(object) * model.n - np.array(model.sums, object)
            white = np.ascontiguousarray((x - mean) @ scaled)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * white.shape[1], pa.int32()), pa.array(white.ravel()))
            deviation = [d if d < 10**38 else None for d in (apart**2).sum(axis=1)]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(deviation, pa.decimal128(38, 0)), lists], ["vec_id", "deviation", "white"])

    explained = F.array(*(F.lit(float(e / model.total_variance)) for e in model.eigenvalues))
    found = rows.select(F.col("vec_id").cast("bigint"), "x").mapInArrow(project, schema)
    found = found.select("vec_id", "deviation", F.posexplode("white").alias("at", "whitened"))
    return found.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).cast("double").alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def whitened_embeddings_query(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings; a deviation beyond 64 bits is null."""
    return whiten(spark.read.parquet(f"{root}/embeddings.parquet")).withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
