import math

import numpy as np
import pytest

from tidecast.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, weight string, x int"


def frame(spark, rows):
    return spark.createDataFrame([(i, v, "extra", 0) for i, v in rows], SCHEMA)


def check(result, vectors, k):
    """Compares with numpy on the whole matrix."""
    x = np.floor(1024 * np.array(vectors, np.float32).astype(float)).astype(np.int64) + 100_000
    n, total = len(x), x.sum(0)
    centred = x - total / n
    covariance = centred.T @ centred / n
    variances, directions = (a[..., ::-1] for a in np.linalg.eigh(covariance))
    for c in range(k):
        rows = [r for r in result if r.component == c + 1]
        assert len(rows) == n and {r.n for r in rows} == {n}
        assert sorted(r.deviation for r in rows) == sorted(((n * x - total) ** 2).sum(1).tolist())
        assert {round(r.explained, 9) for r in rows} == {round(variances[c] / np.trace(covariance), 9)}
        expected = np.sort(centred @ directions[:, c] / math.sqrt(variances[c]))
        found = np.sort([r.whitened for r in rows])
        assert np.allclose(found, expected, atol=1e-7) or np.allclose(-found[::-1], expected, atol=1e-7)
    assert max(r.identity_error for r in result) < 1e-9


def test_equals_whitening_the_whole_matrix(spark):
    dice = np.random.default_rng(5)
    vectors = (dice.normal(size=(300, 12)) * np.arange(1, 13)).astype(np.float32).tolist()
    vectors += [vectors[0]] * 200 + [vectors[1]] * 3  # one vector holds two fifths of all rows
    odd = [(900, None), (901, [1.0, None] + [0.0] * 10), (902, [float("nan")] * 12), (903, [float("inf")] + [0.0] * 11)]
    result = whiten(frame(spark, [*enumerate(vectors), *odd]).repartition(7)).collect()
    check(result, vectors, 8)
    copies = {r.whitened for r in result if r.component == 1 and (r.vec_id == 0 or 300 <= r.vec_id < 500)}
    assert len(copies) == 1


def test_fewer_dimensions_than_components_and_repeated_ids(spark):
    vectors = [[0.0, 1.0], [0.5, 0.25], [1.0, 0.0], [1.0, 0.5], [1.0, 0.5]]
    result = whiten(frame(spark, [(7, vectors[0]), (7, vectors[1]), (None, vectors[2]), (8, vectors[3]), (8, vectors[4])])).collect()
    check(result, vectors, 2)
    assert len(result) == 10


@pytest.mark.parametrize("vectors, n", [([], 0), ([[1.0, 2.0]], 2), ([[1.0], [1.0]], 2), ([[], []], 0), ([[1e30, 0.0], [0.0, 0.0]], 2), ([[1e12, 0.0], [0.0, 0.0]], 4)])
def test_degenerate_tables(spark, vectors, n):
    assert whiten(frame(spark, enumerate(vectors))).count() == n


def test_component_without_variance_is_null(spark):
    result = whiten(frame(spark, enumerate([[0.0, 1.0], [2.0, 1.0], [2.0]]))).collect()
    assert all(math.isfinite(r.whitened) for r in result)
    flat = whiten(frame(spark, enumerate([[0.0, 1.0], [2.0, 1.0]]))).collect()
    assert [r.whitened for r in flat if r.component == 2] == [None, None]
