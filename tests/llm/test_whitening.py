import numpy as np
import pytest

from ledgerline.llm import whitening


def table(spark, rows, kind="double"):
    convert = int if kind == "long" else float
    return spark.createDataFrame([(i, [convert(c) for c in r]) for i, r in enumerate(rows)], f"id long, vector array<{kind}>")


def exact(rows, count):
    """Variances and components from the full covariance matrix."""
    centred = rows - rows.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(rows))
    return values[::-1][:count], vectors[:, ::-1][:, :count], centred


@pytest.mark.parametrize("spread", [np.linspace(1, 3, 12), np.logspace(0, -5, 12), [5, 5, 5, 3, 3, 2, 2, 2, 1, 1, 1, 1]])
def test_equals_full_eigendecomposition(spark, spread):
    random = np.random.default_rng(13)
    rows = random.standard_normal((700, 12)) * np.asarray(spread) @ np.linalg.qr(random.standard_normal((12, 12)))[0] + 7
    model = whitening.fit(table(spark, rows), 8)
    variances, components, centred = exact(rows, 8)
    assert np.allclose(model.variances, variances, rtol=1e-9)
    assert np.isclose(model.total_variance, rows.var(axis=0).sum(), rtol=1e-12)
    assert np.abs(np.abs((model.components * components).sum(axis=0)) - 1).max() < 1e-9
    assert model.identity_error < 1e-8
    found = np.array([r.whitened for r in whitening.whiten(table(spark, rows), model).orderBy("id").collect()])
    expected = centred @ components / np.sqrt(variances)
    assert np.allclose(found * np.sign((model.components * components).sum(axis=0)), expected, atol=1e-6)


def test_equal_variances_give_orthogonal_components(spark):
    corners = np.array([[(i >> k & 1) * 2 - 1 for k in range(6)] for i in range(64)], dtype=float)
    model = whitening.fit(table(spark, corners), 6)
    assert np.allclose(model.variances, 1) and np.allclose(model.components.T @ model.components, np.eye(6))
    assert model.identity_error < 1e-12


def test_fewer_vectors_than_dimensions_and_repeated_ones(spark):
    random = np.random.default_rng(1)
    rows = np.repeat(random.integers(0, 2000, (5, 9)) + 10**6, 3, axis=0)
    model = whitening.fit(table(spark, rows, "long"), 9)
    assert model.sums == rows.sum(axis=0).tolist() and model.n == 15
    variances, _, _ = exact(rows.astype(float), 4)
    assert np.allclose(model.variances, variances, rtol=1e-8) and model.identity_error < 1e-6


def test_equal_vectors_and_empty_tables_have_no_components(spark):
    assert whitening.fit(table(spark, [])).n == 0
    same = table(spark, [[1, 2, 3]] * 4)
    model = whitening.fit(same)
    assert model.components.shape == (3, 0) and model.total_variance == 0
    assert [r.whitened for r in whitening.whiten(same, model).collect()] == [[]] * 4


def test_vectors_of_several_lengths_are_refused(spark):
    with pytest.raises(ValueError):
        whitening.fit(table(spark, [[1, 2], [1, 2, 3]]))


def test_usable_vectors(spark):
    rows = [[1.0, 2.0], None, [], [1.0, None], [float("nan"), 1.0], [float("-inf"), 1.0], [1.0, 2.0, 3.0], [0.0, 0.0]]
    table = spark.createDataFrame(list(enumerate(rows)), "id long, v array<float>")
    assert sorted(r.id for r in whitening.usable(table, "v").collect()) == [0, 7]
    assert whitening.usable(table.limit(0), "v").isEmpty()
