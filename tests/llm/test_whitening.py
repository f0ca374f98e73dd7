"""Whitening against a full eigendecomposition, on made-up vectors."""

import numpy as np
import pytest

from epistrata.llm.eigenpairs import leading_eigenpairs
from epistrata.llm.whitening import fixed_point, whiten


@pytest.mark.parametrize(("size", "rank"), [(1, 1), (5, 5), (40, 3), (40, 40), (200, 200)])
def test_eigenpairs_equal_a_full_decomposition(size, rank):
    rng = np.random.default_rng(size)
    half = rng.standard_normal((size, rank)) * rng.uniform(1, 3, rank)
    matrix = half @ half.T
    values, axes = leading_eigenpairs(lambda block: matrix @ block, size, 8)
    want = np.linalg.eigvalsh(matrix)[::-1][: len(values)]
    assert len(values) == min(8, size) and np.allclose(values, want, rtol=0, atol=1e-12 * want[0])
    assert np.abs(matrix @ axes - axes * values).max() < 1e-11 * want[0]
    assert np.allclose(axes.T @ axes, np.eye(len(values)), atol=1e-12)


def test_whitening_equals_a_full_decomposition(spark):
    rng = np.random.default_rng(3)
    x = np.floor(rng.standard_normal((300, 12)) * rng.uniform(100, 900, 12)).astype(int) + 100_000
    x[17] = x[4]
    rows = [(k, v.tolist(), "") for k, v in enumerate(x)] + [(900, None, ""), (901, [], ""), (902, [1, 2], ""), (903, [None] * 12, "")]
    found = whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>, whitened string").repartition(5), 3).toPandas()
    assert sorted(found.vec_id) == sorted(np.repeat(range(300), 3)) and set(found.n) == {300}
    n, sums = len(x), x.sum(0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    for component, group in found.sort_values("vec_id").groupby("component"):
        value, axis = values[-component], axes[:, -component]
        want = (x - sums / n) @ axis / np.sqrt(value)
        assert np.allclose(group.whitened * np.sign(group.whitened.iloc[0] * want[0]), want, atol=1e-10)
        assert np.allclose(group.explained, value / values.sum())
        assert [int(d) for d in group.deviation] == ((n * x - sums) ** 2).sum(1).tolist()
    assert found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-12


def test_deviations_beyond_64_bits(spark):
    rows = [(0, [3 * 10**9, 0]), (1, [-3 * 10**9, 1])]
    found = whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>")).collect()
    assert {int(r.deviation) for r in found} == {(6 * 10**9) ** 2 + 1}


def test_vectors_without_variance(spark):
    rows = spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], "vec_id long, vector array<long>")
    assert whiten(rows).count() == 0 and whiten(rows.limit(0)).count() == 0


def test_fixed_point_drops_incomplete_vectors(spark):
    rows = [(1, [0.5, -0.0001]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("-inf"), 1.0])]
    found = fixed_point(spark.createDataFrame(rows, "vec_id int, embedding array<float>")).collect()
    assert [(r.vec_id, r.vector) for r in found] == [(1, [512, -1])]
