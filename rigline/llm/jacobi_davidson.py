"""Matrix-free solver for the leading eigenpairs of a symmetric matrix.

Implements the Jacobi-Davidson method (Sleijpen and van der Vorst, 1996) in block form. A matrix
product may require a full table scan, so each product is batched over all active vectors.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

MatrixProduct = Callable[[np.ndarray], np.ndarray]

_EPSILON = np.finfo(float).eps
# A unit vector extends a subspace only if the norm of its orthogonal component exceeds this value.
_NEW_DIRECTION_TOLERANCE = 1e-7


@dataclass(frozen=True)
class SolverConfig:
    """Configuration for the Jacobi-Davidson eigensolver.

    ``spare`` extra vectors are refined alongside the requested ones to separate the last requested
    eigenvalue from those just below it. The search subspace holds up to ``space_blocks`` times the
    block size. Each correction uses ``inner_steps`` MINRES iterations. An eigenpair is locked when
    its residual norm is at most ``tolerance`` times the largest eigenvalue; the default is a small
    multiple of machine epsilon.
    """

    spare: int = 8
    space_blocks: int = 3
    inner_steps: int = 3
    tolerance: float = 64 * _EPSILON
    max_steps: int = 500
    seed: int = 0

    def __post_init__(self) -> None:
        if self.spare < 0 or self.space_blocks < 3 or self.inner_steps < 1:
            raise ValueError(
                "A solver needs three blocks of space and at least one inner step."
            )


class Eigenpairs(NamedTuple):
    """Eigenvalues in descending order, their unit eigenvectors as columns, and residual norms."""

    values: np.ndarray
    vectors: np.ndarray
    residuals: np.ndarray


def compute_leading_eigenpairs(
    matmul: MatrixProduct,
    dimension: int,
    n_pairs: int,
    config: SolverConfig = SolverConfig(),
) -> Eigenpairs:
    """Compute up to ``n_pairs`` leading eigenpairs of a positive semi-definite matrix."""
    n_pairs, block_size = min(n_pairs, dimension), min(
        n_pairs + config.spare, dimension
    )
    rng = np.random.default_rng(config.seed)
    locked = basis = products = np.empty((dimension, 0))
    eigenvalues, locked_norms = [], []
    directions = rng.standard_normal((dimension, block_size))
    for _ in range(config.max_steps):
        new_vectors = _orthonormalize(directions, np.hstack([locked, basis]))
        basis = np.hstack([basis, new_vectors])
        products = np.hstack([products, matmul(new_vectors)])
        ritz_values, rotation = _rayleigh_ritz(basis, products)
        basis = basis @ rotation
        products = products @ rotation
        # Residual components within the subspace are rounding error that no correction can remove.
        residuals = _project_out(
            products - basis * ritz_values, np.hstack([locked, basis])
        )
        norms = np.linalg.norm(residuals, axis=0)

        is_converged = norms <= config.tolerance * max(
            [*eigenvalues, ritz_values[0], 0.0]
        )
        n_converged = min(
            int(np.cumprod(is_converged).sum()), n_pairs - len(eigenvalues)
        )
        locked = np.hstack([locked, basis[:, :n_converged]])
        eigenvalues = [*eigenvalues, *ritz_values[:n_converged]]
        locked_norms = [*locked_norms, *norms[:n_converged]]
        if len(eigenvalues) == n_pairs:
            order = np.argsort(eigenvalues)[::-1]
            return Eigenpairs(
                np.array(eigenvalues)[order],
                locked[:, order],
                np.array(locked_norms)[order],
            )

        active = slice(n_converged, n_converged + block_size)
        # An eigenvalue lies within one residual norm of its Ritz value. Shifting to the upper bound
        # prevents a poor estimate from converging to an interior eigenvalue.
        shifts = (ritz_values + norms)[active]
        deflation_basis = np.hstack([locked, basis[:, active]])
        directions = _solve_correction_equations(
            matmul, deflation_basis, shifts, residuals[:, active], config.inner_steps
        )
        restart_basis = _compute_restart_basis(
            rotation[:block_size, n_converged:].T,
            block_size,
            (config.space_blocks - 1) * block_size,
        )
        basis = basis[:, n_converged:] @ restart_basis
        products = products[:, n_converged:] @ restart_basis
    raise ArithmeticError(
        f"Only {len(eigenvalues)} of {n_pairs} eigenpairs have converged."
    )


def minres(matmul: MatrixProduct, rhs: np.ndarray, steps: int) -> np.ndarray:
    """Return the minimum-residual solution for each column of ``rhs`` after ``steps`` iterations.

    ``matmul`` may apply a different symmetric, possibly indefinite, matrix to each column (Paige
    and Saunders, 1975). A column stops updating if its Krylov subspace is exhausted early.
    """
    residual = np.linalg.norm(rhs, axis=0)
    lanczos = _safe_divide(rhs, residual)
    solution = prev_lanczos = direction = prev_direction = np.zeros_like(rhs)
    off_diagonal = sine = prev_sine = np.zeros_like(residual)
    cosine = prev_cosine = np.ones_like(residual)
    for _ in range(steps):
        product = matmul(lanczos) - off_diagonal * prev_lanczos
        diagonal = (lanczos * product).sum(axis=0)
        product -= diagonal * lanczos
        next_off_diagonal = np.linalg.norm(product, axis=0)

        # Apply the previous two Givens rotations to the new column of the tridiagonal matrix.
        second_superdiag = prev_sine * off_diagonal
        superdiag = prev_cosine * off_diagonal
        superdiag, diagonal = (
            cosine * superdiag + sine * diagonal,
            cosine * diagonal - sine * superdiag,
        )
        pivot = np.hypot(diagonal, next_off_diagonal)
        prev_cosine, prev_sine = cosine, sine
        cosine = _safe_divide(diagonal, pivot)
        sine = _safe_divide(next_off_diagonal, pivot)

        direction, prev_direction = (
            _safe_divide(
                lanczos - superdiag * direction - second_superdiag * prev_direction,
                pivot,
            ),
            direction,
        )
        solution = solution + cosine * residual * direction
        residual = -sine * residual
        lanczos, prev_lanczos, off_diagonal = (
            _safe_divide(product, next_off_diagonal),
            lanczos,
            next_off_diagonal,
        )
    return solution


def _rayleigh_ritz(
    basis: np.ndarray, products: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Ritz values in descending order and the Ritz vectors' coordinates in ``basis``.

    The Ritz vectors are orthonormal even if the basis has lost orthogonality through rounding.
    """
    inv_cholesky = np.linalg.inv(np.linalg.cholesky(basis.T @ basis))
    projected = inv_cholesky @ (basis.T @ products) @ inv_cholesky.T
    ritz_values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    return ritz_values[::-1], inv_cholesky.T @ rotation[:, ::-1]


def _solve_correction_equations(
    matmul: MatrixProduct,
    deflation_basis: np.ndarray,
    shifts: np.ndarray,
    residuals: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Approximately solve ``P (A - shift) P t = -residual``.

    ``P`` projects out ``deflation_basis``.
    """

    def apply_projected_operator(vectors: np.ndarray) -> np.ndarray:
        return _project_out(matmul(vectors) - shifts * vectors, deflation_basis)

    return minres(
        apply_projected_operator, -_project_out(residuals, deflation_basis), steps
    )


def _compute_restart_basis(
    prev_vectors: np.ndarray, block_size: int, max_size: int
) -> np.ndarray:
    """Return restart basis coordinates spanning the current and previous leading Ritz vectors.

    The previous vectors preserve the last search direction, as in the conjugate gradient method.
    """
    identity = np.eye(len(prev_vectors))
    if len(prev_vectors) <= max_size:
        return identity
    leading_vectors = identity[:, : max_size - block_size]
    prev_directions = np.linalg.qr(prev_vectors[max_size - block_size :])[0]
    return np.hstack(
        [leading_vectors, identity[:, max_size - block_size :] @ prev_directions]
    )


def _orthonormalize(vectors: np.ndarray, existing_basis: np.ndarray) -> np.ndarray:
    """Orthonormalize ``vectors`` against an orthonormal basis, dropping dependent directions."""
    vectors = _safe_divide(vectors, np.linalg.norm(vectors, axis=0))
    # Reorthogonalize to remove components of the existing basis left by cancellation in pass one.
    for _ in range(2):
        basis, singular_values, _ = np.linalg.svd(
            _project_out(vectors, existing_basis), full_matrices=False
        )
        vectors = basis[:, singular_values > _NEW_DIRECTION_TOLERANCE]
    return vectors


def _project_out(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    return vectors - basis @ (basis.T @ vectors)


def _safe_divide(values: np.ndarray, divisors: np.ndarray) -> np.ndarray:
    """Divide element-wise, returning 0 where the divisor is 0."""
    return np.divide(values, divisors, out=np.zeros_like(values), where=divisors != 0)
