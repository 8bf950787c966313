"""Whitening against exact sums and a plain eigendecomposition, on vectors made up for the test."""

import numpy as np
import pytest

from shoplake.llm import queries
from shoplake.llm.whitening import exact_products, refined_eigenvectors, whitened_components

SCHEMA = "vec_id long, embedding array<float>, component string, whitened int, n string"


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "?", 7, None)
                                  for i, v in enumerate(vectors)], SCHEMA)


def test_components_equal_those_of_all_vectors(spark):
    rng = np.random.default_rng(1)
    good = (rng.normal(size=(400, 8)) * [5, 5, 3, 2, 1, 1, .5, .2]).astype(np.float32).tolist()
    odd = [None, [], [1.0] * 7, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] + [0.0] * 7]
    rows = whitened_components(table(spark, good + good[:50] + odd).repartition(5), scale=64, shift=1_000_000, components=6).toPandas()
    x = np.floor(64 * np.array(good + good[:50])) + 1_000_000
    n, mean = len(x), x.mean(axis=0)
    values, axes = np.linalg.eigh((x - mean).T @ (x - mean) / n)
    values, axes = values[::-1][:6], axes[:, ::-1][:, :6]
    found = rows.pivot(index="vec_id", columns="component", values="whitened")
    assert list(found.index) == list(range(n)) and list(found.columns) == [1, 2, 3, 4, 5, 6] and set(rows.n) == {n}
    expected = (x - mean) @ axes / np.sqrt(values)
    assert np.abs(np.abs(found.to_numpy()) - np.abs(expected)).max() < 1e-8
    assert np.abs(found.to_numpy().T @ found.to_numpy() / n - np.eye(6)).max() < 1e-12 and rows.identity_error.max() < 1e-12
    whole = x.astype(int).astype(object)
    deviations = ((n * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert {r.vec_id: int(r.deviation) for r in rows.itertuples()} == dict(enumerate(deviations))


def test_vectors_without_variance_or_rows(spark):
    assert whitened_components(table(spark, [])).count() == 0
    assert whitened_components(table(spark, [None, []])).count() == 0
    assert whitened_components(table(spark, [[1, 2]] * 5)).count() == 0
    line = whitened_components(table(spark, [[1, 1], [2, 2], [3, 3]])).collect()
    assert len(line) == 3 and {r.component for r in line} == {1} and line[0].explained == pytest.approx(1)


def test_huge_components_are_held_at_the_limit(spark):
    rows = whitened_components(table(spark, [[3e38, 0], [-3e38, 1], [0, 5]])).collect()
    assert len(rows) and all(np.isfinite(r.whitened) for r in rows)


def test_products_of_large_numbers_are_exact():
    rng = np.random.default_rng(2)
    for limit in (10, 2**20, 2**40):
        rows = rng.integers(-limit, limit, (300, 3))
        assert (exact_products(rows) == rows.T.astype(object) @ rows.astype(object)).all()


@pytest.mark.parametrize("values", [
    np.linspace(2, 1, 40), [5, 5 - 1e-9, 3, 3 - 1e-12, 2, 1, 1e-6], [5, 5, 5, 3, 1, 1, 0, 0], [1] * 6, 2 - np.arange(30) * 1e-8, [0, 0]])
def test_eigenvectors_are_exact_beyond_double_precision(values):
    """Also where eigenvalues agree or nearly agree."""
    values = np.array(values, np.longdouble)
    size = len(values)
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(size, size)))[0].astype(np.longdouble)
    for _ in range(3):
        turn = turn @ (1.5 * np.eye(size) - 0.5 * turn.T @ turn)
    matrix = turn @ np.diag(values) @ turn.T
    found, axes = refined_eigenvectors((matrix + matrix.T) / 2)
    assert np.abs(found - values).max() < 1e-13
    assert np.abs(axes.T @ axes - np.eye(size)).max() < 1e-13
    assert np.abs(matrix @ axes - axes * found).max() < 1e-13


def test_whitened_vectors_of_a_folder(spark, tmp_path):
    table(spark, np.random.default_rng(4).normal(size=(60, 40)).tolist()).write.parquet(str(tmp_path / "embeddings.parquet"))
    rows = queries.whitened_vectors(spark, str(tmp_path))
    assert rows.count() == 60 * 32
    assert rows.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
