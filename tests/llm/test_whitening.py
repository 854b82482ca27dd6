import numpy as np
import pytest

from cairn.llm.whitening import leading_eigenpairs, whiten

SCHEMA = "vec_id bigint, embedding array<float>, n string"


@pytest.mark.parametrize("shape, scale", [((200, 64), 1), ((300, 7), 10.0 ** np.arange(7)), ((5, 30), 1), ((9, 1), 1), ((40, 2), 3)])
def test_eigenpairs_equal_a_full_decomposition(shape, scale):
    covariance = np.atleast_2d(np.cov(np.random.default_rng(3).normal(size=shape).T * np.reshape(scale, (-1, 1)), bias=True))
    values, vectors = leading_eigenpairs(covariance, 16)
    expected = np.linalg.eigvalsh(covariance)[::-1][:16]
    assert np.allclose(values, expected, rtol=0, atol=1e-14 * len(covariance) * expected[0])
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
    assert np.allclose(covariance @ vectors.T, vectors.T * values, rtol=0, atol=1e-13 * len(covariance) * expected[0])


def test_equal_eigenvalues_get_separate_vectors():
    values, vectors = leading_eigenpairs(np.diag([2.0, 5, 5, 5, 1, 2]), 5)
    assert np.allclose(values, [5, 5, 5, 2, 2]) and np.allclose(vectors @ vectors.T, np.eye(5))
    assert np.array_equal(leading_eigenpairs(np.zeros((3, 3)), 2)[0], [0, 0])


def whole(vectors) -> np.ndarray:
    return np.floor(64 * np.array(vectors, np.float32).astype(float)).astype(int) + 1_000_000


def test_whitened_vectors_equal_numpy(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(400, 24)) * np.linspace(1, 3, 24)).astype(np.float32).tolist()
    # A third of all rows are copies, which must not pull the mean.
    vectors += [vectors[0]] * 200
    found = whiten(spark.createDataFrame([(i, v, "") for i, v in enumerate(vectors)], SCHEMA)).toPandas()
    x = whole(vectors)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    covariance = np.cov(fit.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:16], axes[:, ::-1][:, :16]
    white = (x - sums / n) @ axes / np.sqrt(values)
    assert len(found) == 600 * 16 and set(found["n"]) == {n}
    assert found["identity_error"].max() < 1e-9
    table = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.abs(table), np.abs(white), atol=1e-9)
    assert np.allclose(found.groupby("component")["explained"].first(), values / np.trace(covariance), rtol=1e-10)
    exact = [sum((n * int(c) - int(s)) ** 2 for c, s in zip(row, sums)) for row in x]
    assert [int(d) for d in found.groupby("vec_id")["deviation"].first()] == exact


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0], ""), (1, [1.0, 2.0], ""), (None, [3.0, 1.0], ""), (2, [0.0, 0.5], None), (3, None, ""), (4, [], "")]
    rows += [(5, [1.0, None], ""), (6, [nan, 1.0], ""), (7, [1.0, -inf], ""), (8, [1.0, 2.0, 3.0], ""), (9, [3e38, 0.0], "")]
    found = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id or 0, r.component) for r in found) == [(0, 1), (0, 2), (1, 1), (1, 1), (1, 2), (1, 2), (2, 1), (2, 2)]
    assert {r.n for r in found} == {3}
    for few in (rows[:2], rows[4:5], []):
        none = whiten(spark.createDataFrame(few, SCHEMA))
        assert none.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"] and none.count() == 0
