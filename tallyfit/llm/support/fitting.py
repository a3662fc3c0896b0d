"""L-BFGS optimisation for the smooth, convex losses of the small classifiers."""

from __future__ import annotations

import warnings
from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

from tallyfit.errors import ConvergenceWarning

LossFunction = Callable[[np.ndarray], tuple[float, np.ndarray]]
_LBFGS_HISTORY_SIZE = 10


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * log_odds))


def _descent_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the descent direction from recent steps with the L-BFGS two-loop recursion."""
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    if not history:
        return direction / np.linalg.norm(gradient)
    step, grad_diff = history[-1]
    direction = direction * (step @ grad_diff / (grad_diff @ grad_diff))
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction


def minimise(
    loss_fn: LossFunction, n_weights: int, penalty: float, max_steps: int = 1_000
) -> np.ndarray:
    """Return the weights that minimise ``loss_fn`` plus ``penalty / 2`` times their squared L2 norm.

    Uses L-BFGS. ``loss_fn`` must return the loss and its gradient. Emits a ``ConvergenceWarning``
    if ``max_steps`` is reached before convergence.
    """

    def penalised_loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = loss_fn(weights)
        return loss + penalty / 2 * (weights @ weights), gradient + penalty * weights

    weights, history = np.zeros(n_weights), deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = penalised_loss(weights)
    for _ in range(max_steps):
        if not gradient.any():
            break
        step = _descent_direction(gradient, history)
        if -(gradient @ step) <= 1e-7 * (1 + abs(loss)):
            break
        while (trial := penalised_loss(weights + step))[0] > loss + 1e-4 * (
            gradient @ step
        ):
            step = step / 2
        history.append((step, trial[1] - gradient))
        weights, (loss, gradient) = weights + step, trial
    else:
        warnings.warn(
            f"the loss still fell at step {max_steps}", ConvergenceWarning, stacklevel=2
        )
    return weights
