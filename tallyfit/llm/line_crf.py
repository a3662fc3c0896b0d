"""A linear-chain conditional random field (CRF) with two labels, bad (0) and good (1).

The score of a label sequence is the sum of the emission scores of its good items plus
``transitions[a, b]`` for each item labelled ``a`` that is followed by one labelled ``b``.
Computation is vectorized across chains.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallyfit.llm.support.arrays import lengths_to_offsets, concat_ranges
from tallyfit.llm.support.fitting import logistic, minimise

SEGMENT_ITEMS = 64


class LinearChainCRF(NamedTuple):
    """CRF parameters: feature weights for the emission scores and a 2 x 2 transition matrix."""

    weights: np.ndarray
    transitions: np.ndarray


def _propagate_beliefs(beliefs: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Propagate log-odds through transition scores, returning the log score of each target label."""
    return np.logaddexp(scores[0], scores[1] + beliefs)


def _iter_run_steps(
    starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Iterate over runs in lockstep, yielding the active runs and their positions at each step."""
    order = np.argsort(-lengths)
    for step, n_active in enumerate(
        np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    ):
        yield order[:n_active], starts[order[:n_active]] + step


def _forward_messages(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute each item's forward message, the log-odds from the preceding items in its chain.

    Long chains are split into segments that are processed in lockstep. The first pass computes each
    segment's transfer matrix, which determines the incoming message of the next segment. The second
    pass propagates those messages within each segment.
    """
    n_segments = -(-np.diff(offsets) // SEGMENT_ITEMS)
    starts = (
        np.repeat(offsets[:-1], n_segments)
        + concat_ranges(0, n_segments) * SEGMENT_ITEMS
    )
    lengths = np.diff(starts, append=offsets[-1])
    chain_offsets = lengths_to_offsets(n_segments)
    non_final = concat_ranges(chain_offsets[:-1], np.maximum(n_segments - 1, 0))
    transfer = np.repeat(
        np.where(np.eye(2), 0, -np.inf)[..., None], len(starts), axis=2
    )
    for runs, positions in _iter_run_steps(starts[non_final], lengths[non_final]):
        # Axes: current label, first label of the segment, next label, segment.
        prefix_scores = transfer[:, :, non_final[runs]].swapaxes(0, 1)[:, :, None]
        path_scores = prefix_scores + transitions[:, None, :, None]
        transfer[:, :, non_final[runs]] = _propagate_beliefs(
            emissions[positions], path_scores
        )

    incoming = np.zeros(len(starts))
    messages = np.empty(len(emissions))
    for _, segments in _iter_run_steps(chain_offsets[:-1], n_segments - 1):
        bad_score, good_score = _propagate_beliefs(
            incoming[segments], transfer[:, :, segments]
        )
        incoming[segments + 1] = good_score - bad_score
    for segments, positions in _iter_run_steps(starts, lengths):
        messages[positions] = incoming[segments]
        bad_score, good_score = _propagate_beliefs(
            emissions[positions] + messages[positions], transitions[..., None]
        )
        incoming[segments] = good_score - bad_score
    return messages


def _forward_backward(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    backward = _forward_messages(
        emissions[::-1], offsets[-1] - offsets[::-1], transitions.T
    )
    return _forward_messages(emissions, offsets, transitions), backward[::-1]


def predict_marginals(
    model: LinearChainCRF, features: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each item's marginal probability of being good, given its whole chain."""
    emissions = features @ model.weights
    return logistic(
        emissions + sum(_forward_backward(emissions, offsets, model.transitions))
    )


def _unpack_parameters(parameters: np.ndarray) -> LinearChainCRF:
    return LinearChainCRF(parameters[:-4], parameters[-4:].reshape(2, 2))


def negative_log_likelihood(
    parameters: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the loss and its gradient; ``parameters`` holds the weights, then the four transitions."""
    weights, transitions = _unpack_parameters(parameters)
    emissions = features @ weights
    forward, backward = _forward_backward(emissions, offsets, transitions)
    is_last = np.isin(np.arange(len(labels)), offsets - 1)
    non_final = np.flatnonzero(~is_last)
    left = (emissions + forward)[non_final]
    right = (emissions + backward)[non_final + 1]

    log_partition = np.logaddexp(transitions[0, 0], transitions[1, 0] + left).sum()
    log_partition += np.logaddexp(0, (emissions + forward)[is_last]).sum()
    observed_pairs = np.bincount(
        2 * labels[non_final] + labels[non_final + 1], minlength=4
    )
    loss = log_partition - emissions @ labels - transitions.ravel() @ observed_pairs

    pair_scores = np.stack([np.zeros_like(left), right, left, left + right])
    pair_scores += transitions.reshape(4, 1)
    pair_odds = np.exp(pair_scores - pair_scores.max(axis=0))
    expected_pairs = (pair_odds / pair_odds.sum(axis=0)).sum(axis=1)
    residuals = logistic(emissions + forward + backward) - labels
    return loss, np.concatenate([residuals @ features, expected_pairs - observed_pairs])


def fit_crf(
    features: np.ndarray, labels: np.ndarray, offsets: np.ndarray, penalty: float
) -> LinearChainCRF:
    """Fit a CRF to labelled chains by penalised maximum likelihood."""

    def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        return negative_log_likelihood(parameters, features, labels, offsets)

    return _unpack_parameters(minimise(loss, features.shape[1] + 4, penalty))
