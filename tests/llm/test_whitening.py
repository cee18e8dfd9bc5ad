"""Whitening against a plain eigendecomposition.  All vectors are made up for the tests."""

import numpy as np
import pytest

from wqflow.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string, x string"


def vectors(spark, rows):
    return whitening.grid_vectors(spark.createDataFrame(
        [(i, None if v is None else [None if c is None else float(c) for c in v], "x", "y") for i, v in rows], SCHEMA))


def test_whitening_matches_an_eigendecomposition(spark):
    random = np.random.default_rng(4)
    rows = [*enumerate(random.standard_normal((300, 24)) * np.logspace(1, -1, 24))]
    rows += [(7, rows[7][1]), (None, rows[8][1]), *((1000 + i, rows[9][1]) for i in range(200))]
    odd = [(900, None), (901, [1.0, None] * 12), (902, [float("nan")] * 24), (903, [float("inf")] * 24), (904, [1.0]), (905, [])]
    data = vectors(spark, rows + odd)
    model = whitening.fit_whitening(data)
    x = np.floor(64 * np.array([v for _, v in rows], np.float32).astype(float)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = fit - sums / n
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    variances, axes = variances[::-1][:16], axes[:, ::-1][:, :16]
    assert model.n == n == 300 and (model.sums == sums).all() and model.identity_error < 1e-9
    assert model.variances == pytest.approx(variances, rel=1e-9)
    assert model.explained == pytest.approx(variances / centred.var(0).sum(), rel=1e-9)
    got = sorted((r.vec_id or -1, int(r.deviation), *np.abs(r.whitened)) for r in whitening.whiten(data, model).collect())
    away = ((n * x - sums) ** 2).sum(1)
    want = sorted((i or -1, int(a), *np.abs(w)) for (i, _), a, w in zip(rows, away, (x - sums / n) @ axes / np.sqrt(variances)))
    assert [g[:2] for g in got] == [w[:2] for w in want] and np.allclose(got, want, rtol=1e-7, atol=1e-7)


def test_few_directions_and_equal_variances(spark):
    corners = np.vstack([np.eye(20), -np.eye(20)])
    model = whitening.fit_whitening(vectors(spark, enumerate(corners)))
    assert model.explained == pytest.approx([1 / 20] * 16) and model.identity_error < 1e-12
    line = whitening.fit_whitening(vectors(spark, [(i, [i, 2 * i, 5]) for i in range(9)]))
    assert line.explained == pytest.approx([1.0]) and line.axes.shape == (3, 1)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_without_variance_there_are_no_components(spark, tmp_path, rows):
    spark.createDataFrame([(i, v, "x", "y") for i, v in rows], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitening.whitened_embeddings(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("n, size, fall", [(500, 64, 0), (400, 200, -3), (10, 64, 0), (500, 30, -4)])
def test_bidiagonalisation_finds_singular_vectors(n, size, fall):
    x = np.random.default_rng(1).standard_normal((n, size)) * np.logspace(0, fall, size)
    values, axes = whitening.bidiagonalise(lambda block: x.T @ (x @ block), size, 16)
    _, exact, rows = np.linalg.svd(x, full_matrices=False)
    found = len(values)
    assert found == min(n, 16) and np.allclose(values, exact[:found], rtol=1e-9)
    assert np.allclose(np.abs((axes * rows[:found].T).sum(0)), 1)
