import numpy as np
import pytest

from sheetwise.llm.whitening import fit_whitening, leading_eigenvectors, whiten, whitened_embeddings


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "clash", "clash") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, row string, line string")


def spectrum(x):
    centred = x - x.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    return values[::-1], vectors[:, ::-1]


def test_eigenvectors_match_a_direct_solution():
    """Among many nearly equal variances, with far fewer directions carried along than there are dimensions."""
    x = np.random.default_rng(1).normal(size=(2000, 150)) * np.linspace(1, 1.1, 150)
    values, vectors = spectrum(x)
    centred = x - x.mean(0)
    found, directions = leading_eigenvectors(lambda q: centred.T @ (centred @ q) / len(x), 150, 5, block=15)
    assert found == pytest.approx(values[:5], rel=1e-12)
    assert np.abs((directions * vectors[:, :5]).sum(0)) == pytest.approx(np.ones(5), abs=1e-11)


def test_components_match_a_direct_solution(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(700, 40)) @ np.diag(np.linspace(3, 1, 40)) + 100
    x[5:9] = x[5]
    df = table(spark, x.tolist()).repartition(6)
    fitted = fit_whitening(df, components=4)
    values, vectors = spectrum(x)
    assert fitted.rows == 700 and fitted.variances == pytest.approx(values[:4], rel=1e-10)
    assert fitted.total == pytest.approx(values.sum(), rel=1e-10)
    expected = (x - x.mean(0)) @ vectors[:, :4] / np.sqrt(values[:4])
    got = {r.row.vec_id: r.whitened for r in whiten(df, fitted).collect()}
    found = np.array([got[i] for i in range(700)])
    assert found * np.sign((found * expected).sum(0)) == pytest.approx(expected, abs=1e-8)


def test_directions_without_variance_are_left_out(spark):
    flat = np.outer(np.arange(6.0), [1.0, 2.0, 0.0])
    assert len(fit_whitening(table(spark, flat.tolist())).variances) == 1
    same = fit_whitening(table(spark, [[1.0, 2.0]] * 3))
    assert (same.rows, len(same.variances)) == (3, 0)
    assert fit_whitening(table(spark, [])).rows == 0


def test_embeddings_are_whitened_on_their_grid(spark, scratch_dir):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 12)).tolist()
    table(spark, [*x, None, [None] * 12, [float("nan")] * 12, [float("inf")] * 12]).write.parquet(f"{scratch_dir}/embeddings.parquet")
    grid = np.floor(1024 * np.array(x)).astype(int) + 100000
    values, vectors = spectrum(grid)
    rows = whitened_embeddings(spark, scratch_dir).collect()
    assert sorted((r.vec_id, r.component) for r in rows) == [(i, c) for i in range(300) for c in range(1, 9)]
    apart = ((300 * grid - grid.sum(0)) ** 2).sum(1)
    assert all(r.n == 300 and r.deviation == apart[r.vec_id] and r.identity_error < 1e-9 for r in rows)
    assert all(r.explained == pytest.approx(values[r.component - 1] / values.sum()) for r in rows)
    along = (grid - grid.mean(0)) @ vectors[:, :8] / np.sqrt(values[:8])
    assert all(abs(r.whitened) == pytest.approx(abs(along[r.vec_id, r.component - 1]), abs=1e-8) for r in rows)


def test_without_usable_embeddings_nothing_is_returned(spark, scratch_dir):
    table(spark, [None]).write.parquet(f"{scratch_dir}/embeddings.parquet")
    assert whitened_embeddings(spark, scratch_dir).count() == 0
