from fractions import Fraction
from math import floor, inf, nan

import numpy as np
import pytest

from rigline.llm import whitening
from rigline.llm.jacobi_davidson import SolverConfig, compute_leading_eigenpairs, minres
from rigline.llm.whitening import Centroid, QuantizationGrid, fit_whitening, whiten
from tests.llm.corpus import table

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"
GRID = QuantizationGrid(1024, 100_000)

SPECTRA = {
    "flat": np.linspace(1.2, 1, 300),
    "steep": 10.0 ** -np.arange(0, 60, 0.5),
    "repeated": np.repeat([9.0, 5, 2, 1], [3, 20, 7, 70]),
    "nearly equal": np.r_[1 + 1e-9 * np.arange(10, 0, -1), np.linspace(0.9, 0, 90)],
    "low rank": np.r_[3.0, 2, 1, np.zeros(97)],
    "zero": np.zeros(30),
    "few dimensions": np.array([2.0, 1, 0.5]),
    "just over a block": np.linspace(2, 1, 17),
}


def make_matrix_with_spectrum(eigenvalues):
    eigenvectors = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(eigenvalues), len(eigenvalues)))
    )[0]
    return eigenvectors * eigenvalues @ eigenvectors.T


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_reach_double_precision_with_bounded_block_size(name):
    spectrum = SPECTRA[name]
    matrix = make_matrix_with_spectrum(SPECTRA[name])

    def multiply(vectors):
        assert vectors.shape[1] <= 16
        return matrix @ vectors

    eigenvalues, eigenvectors, _ = compute_leading_eigenpairs(multiply, len(matrix), 8)
    np.testing.assert_allclose(
        eigenvalues, spectrum[:8], rtol=0, atol=1e-13 * spectrum[0]
    )
    np.testing.assert_allclose(
        matrix @ eigenvectors,
        eigenvectors * eigenvalues,
        rtol=0,
        atol=3e-14 * spectrum[0],
    )
    np.testing.assert_allclose(
        eigenvectors.T @ eigenvectors, np.eye(len(eigenvalues)), rtol=0, atol=1e-13
    )


def test_solver_raises_on_non_convergence():
    with pytest.raises(ArithmeticError, match="0 of 8"):
        compute_leading_eigenpairs(
            make_matrix_with_spectrum(SPECTRA["flat"]).dot,
            300,
            8,
            SolverConfig(max_steps=3),
        )


@pytest.mark.parametrize("steps", [1, 2, 5])
def test_minres_minimises_residual_over_krylov_subspace(steps):
    matrix = make_matrix_with_spectrum(np.linspace(-2, 3, 12))
    rhs = np.arange(12.0)
    krylov = np.column_stack(
        [np.linalg.matrix_power(matrix, k) @ rhs for k in range(steps)]
    )
    expected = krylov @ np.linalg.lstsq(matrix @ krylov, rhs)[0]
    actual = minres(matrix.dot, np.column_stack([rhs, 0 * rhs]), steps)
    np.testing.assert_allclose(
        actual, np.column_stack([expected, 0 * expected]), atol=1e-9
    )


def test_whitening_matches_dense_eigendecomposition_with_edge_case_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(whitening, "_TASK_BYTES", 1)
    monkeypatch.setattr(whitening, "_FAN_IN", 2)
    vectors = (
        np.random.default_rng(0).standard_normal((200, 12)) * np.linspace(2, 1, 12)
        + 1e9
    )
    vectors = np.vstack([vectors, np.repeat(vectors[:1], 100, axis=0)])
    ids = [*range(199), None, *[0] * 100]
    invalid_vectors = [
        None,
        [],
        [1.0] * 5000,
        *([value] + [0.0] * 11 for value in (None, nan, inf, -inf, 1e308)),
    ]
    rows = [*zip(ids, vectors.tolist()), *enumerate(invalid_vectors, 900)]
    embeddings = table(spark, rows, VECTORS_SCHEMA).repartition(3)
    model = fit_whitening(embeddings, 3, GRID)
    actual = whiten(embeddings, model).collect()

    points = [[floor(1024 * entry) + 100_000 for entry in vector] for vector in vectors]
    sums = [*map(sum, zip(*points))]
    centred = np.array(
        [[float(x - Fraction(s, 300)) for x, s in zip(p, sums)] for p in points]
    )
    eigenvalues, eigenvectors = (
        array[..., :-4:-1] for array in np.linalg.eigh(centred.T @ centred / 300)
    )
    expected = (
        centred
        @ (eigenvectors * np.sign((eigenvectors * model.axes).sum(axis=0)))
        / np.sqrt(eigenvalues)
    )
    assert sorted((row.vec_id for row in actual), key=str) == sorted(ids, key=str)
    for row in actual:
        pos = ids.index(row.vec_id)
        np.testing.assert_allclose(row.whitened, expected[pos], rtol=0, atol=1e-11)
        assert row.deviation == sum(
            (300 * x - s) ** 2 for x, s in zip(points[pos], sums)
        )
    np.testing.assert_allclose(
        model.explained, eigenvalues / centred.var(axis=0).sum(), rtol=1e-12
    )
    assert model.identity_error < 1e-12


@pytest.mark.parametrize(("n", "size"), [(7, 1000), (4 * 10**11, 1000), (5, 2**60)])
def test_deviations_stay_exact_beyond_64_bits(n, size):
    points = [[size, -size, 3], [0, 1, 2]]
    sums = [n * 11 + 3, -n * 5 - 1, n - 1]
    expected = [sum((n * x - s) ** 2 for x, s in zip(point, sums)) for point in points]
    assert (
        Centroid(n, np.array(sums, object)).deviations(np.array(points)).tolist()
        == expected
    )


def test_zero_variance_components_whiten_to_zero(spark):
    embeddings = table(
        spark,
        [(1, [1.0, 5.0]), (2, [3.0, 5.0]), (3, [1.0]), (4, [2.0])],
        VECTORS_SCHEMA,
    )
    model = fit_whitening(embeddings, 8, GRID)
    whitened = [
        row.whitened for row in whiten(embeddings, model).sort("vec_id").collect()
    ]
    np.testing.assert_allclose(whitened, [[-1, 0], [1, 0]])
    assert (
        model.explained.tolist() == pytest.approx([1, 0]) and model.identity_error == 1
    )
    assert fit_whitening(embeddings.limit(1), 8).explained.tolist() == [0, 0]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, [])]])
def test_returns_no_rows_without_valid_vectors(spark, rows):
    embeddings = table(spark, rows, VECTORS_SCHEMA)
    assert whiten(embeddings, fit_whitening(embeddings, 8)).collect() == []
