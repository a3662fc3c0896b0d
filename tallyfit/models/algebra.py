"""Solve normal equations from cross-products aggregated by Spark.

Every function also accepts batched inputs, so a task can solve thousands of groups in one call.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Relative tolerance: a sum of squares below this fraction of its input sums is rounding error.
NOISE_TOLERANCE = 1e-13


def matvec(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Return the matrix-vector product."""
    return (matrix @ vector[..., None])[..., 0]


def diagonal(matrix: np.ndarray) -> np.ndarray:
    """Return the main diagonal."""
    return np.diagonal(matrix, axis1=-2, axis2=-1)


def safe_divide(
    numerator: np.ndarray | float, denominator: np.ndarray | float
) -> np.ndarray:
    """Divide elementwise, returning NaN where the denominator is not positive."""
    return numerator / np.where(np.greater(denominator, 0), denominator, np.nan)


def logistic_probabilities(log_odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return P(y=1) and P(y=0), each numerically stable even when the other is close to 1."""
    odds = np.exp(-np.abs(log_odds))
    p_high, p_low = 1 / (1 + odds), odds / (1 + odds)
    return np.where(log_odds >= 0, p_high, p_low), np.where(
        log_odds >= 0, p_low, p_high
    )


def invert_gram(
    gram: np.ndarray, candidate_mask: np.ndarray, sum_squares: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Invert X'X over the candidate columns, dropping any that are collinear with earlier ones.

    Returns the inverse (zero for excluded columns) and a mask of the retained columns. A library
    solver would pivot by magnitude, but a regression table must drop columns in term order.
    If ``gram`` was computed from residuals, pass the original sums of squares as ``sum_squares``.
    """
    norms = np.sqrt(np.abs(diagonal(gram) if sum_squares is None else sum_squares))
    retained = np.broadcast_to(candidate_mask, gram.shape[:-1]).copy()
    # Gram-Schmidt: row k combines the first k + 1 columns into a unit vector orthogonal to the
    # previous ones.
    basis = np.zeros_like(gram)
    for k in range(gram.shape[-1]):
        prev_basis = basis[..., :k, :k]
        projections = matvec(prev_basis, gram[..., :k, k])
        slopes = matvec(prev_basis.swapaxes(-1, -2), projections)
        residual_ss = gram[..., k, k] - (projections * projections).sum(-1)
        magnitude = norms[..., k] + (np.abs(slopes) * norms[..., :k]).sum(-1)
        retained[..., k] &= residual_ss > NOISE_TOLERANCE * magnitude**2
        scale = retained[..., k] / np.sqrt(np.where(retained[..., k], residual_ss, 1.0))
        basis[..., k, :k] = -slopes * scale[..., None]
        basis[..., k, k] = scale
    return basis.swapaxes(-1, -2) @ basis, retained


class LeastSquaresResult(NamedTuple):
    """Coefficients, the inverse of X'X, the retained-column mask and the residual sum of squares."""

    beta: np.ndarray
    inverse: np.ndarray
    kept: np.ndarray
    rss: np.ndarray


def solve_least_squares(
    gram: np.ndarray, candidate_mask: np.ndarray, sum_squares: np.ndarray | None = None
) -> LeastSquaresResult:
    """Regress the last column of a Gram matrix on the other columns selected by ``candidate_mask``."""
    sum_squares = diagonal(gram) if sum_squares is None else sum_squares
    xx = gram[..., :-1, :-1]
    xy = gram[..., :-1, -1]
    yy = gram[..., -1, -1]
    inverse, retained = invert_gram(xx, candidate_mask, sum_squares[..., :-1])
    beta = matvec(inverse, xy)
    rss = yy - (beta * (2 * xy - matvec(xx, beta))).sum(-1)
    return LeastSquaresResult(
        beta,
        inverse,
        retained,
        np.where(rss > NOISE_TOLERANCE * sum_squares[..., -1], rss, 0.0),
    )


def total_sum_of_squares(gram: np.ndarray) -> np.ndarray:
    """Return the last column's centred sum of squares. The first column must be the intercept."""
    intercept_only_gram = gram[..., [0, -1], :][..., [0, -1]]
    return solve_least_squares(intercept_only_gram, np.array([True])).rss
