import numpy as np
import pytest

from hearth.llm.eigen import leading_eigenpairs
from hearth.llm.whitening import whiten


@pytest.mark.parametrize("matrix", [
    np.diag([3.0, 3.0, 1.0, 2.0]), np.ones((5, 5)), np.eye(3), np.array([[2.0]]), np.zeros((3, 3)),
    np.cov(np.random.default_rng(1).standard_normal((40, 300)) * np.arange(1, 41)[:, None] * 1e6),
])
def test_eigenpairs_equal_those_of_a_full_solver(matrix):
    values, vectors = leading_eigenpairs(matrix, 4)
    expected = np.linalg.eigvalsh(matrix)[::-1][:4]
    size = max(1e-300, np.abs(matrix).max())
    assert np.allclose(values / size, expected / size, atol=1e-13 * len(matrix))
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T / size, vectors.T * values / size, atol=1e-12)


def test_whitening_equals_a_direct_computation(spark):
    random = np.random.default_rng(2)
    vectors = random.standard_normal((300, 6)) * [5, 4, 3, 2, 1, 0.5] + 70
    rows = [(i, v.tolist(), "extra") for i, v in enumerate(vectors)]
    rows += [(900 + i, vectors[0].tolist(), "a copy") for i in range(200)]
    rows += [(None, vectors[1].tolist(), None), (-1, None, None), (-2, [], None), (-3, [None] * 6, None),
             (-4, [float("nan")] * 6, None), (-5, [float("inf")] + [0.0] * 5, None)]
    got = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string")).toPandas()
    x = np.floor(256 * vectors).astype(int)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert len(got) == 4 * 501 and set(got.n) == {300}
    assert got.identity_error.max() < 1e-10
    for c in range(4):
        mine = got[(got.component == c + 1) & got.vec_id.between(0, 299)].sort_values("vec_id")
        expected = (x - x.mean(axis=0)) @ axes[:, c] / np.sqrt(values[c])
        sign = np.sign(mine.whitened.to_numpy() @ expected)
        assert np.allclose(mine.whitened, sign * expected, atol=1e-9)
        assert np.allclose(mine.explained, values[c] / values.sum())
        assert mine.deviation.tolist() == np.square(300 * x - x.sum(axis=0)).sum(axis=1).tolist()


def test_whitening_of_tables_without_spread(spark):
    kind = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], kind)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], kind)).count() == 0
    line = whiten(spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0]), (3, [1.0, 4.0])], kind)).toPandas()
    assert len(line) == 3 and np.allclose(line.explained, 1)  # a missing component counts as zero
