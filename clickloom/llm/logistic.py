"""Regularised logistic regression for training sets of bounded size."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

MAX_SWEEPS = 200
TOLERANCE = 1e-3
# Shrinks the intercept toward its prior when the training set is empty or has only one class.
INTERCEPT_RIDGE = 0.1


class Feature(NamedTuple):
    """A sparse feature column and the prior for its weight."""

    rows: np.ndarray
    values: np.ndarray
    prior: float = 0.0

    @classmethod
    def of(cls, dense: np.ndarray, prior: float = 0.0) -> Feature:
        rows = np.flatnonzero(dense)
        return cls(rows, dense[rows].astype(float), prior)


def probability(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(
    features: Sequence[Feature],
    targets: np.ndarray,
    sample_weights: np.ndarray | None = None,
    *,
    lasso: float = 0.0,
    ridge: float = 0.0,
    least_weight: float = -np.inf,
    prior_intercept: float = 0.0,
) -> tuple[float, list[float]]:
    """Fit by coordinate descent with soft thresholding, and return the intercept and weights.

    ``targets`` may be probabilities, and ``sample_weights`` gives the number of observations per row. The L1 and
    L2 penalties apply to each weight's distance from its prior, so the lasso leaves most weights at their priors.
    """
    sample_weights = np.ones(len(targets)) if sample_weights is None else sample_weights
    columns = [Feature.of(np.ones(len(targets)), prior_intercept), *features]
    reg_params = [
        (0.0, INTERCEPT_RIDGE, -np.inf),
        *[(lasso, ridge, least_weight)] * len(features),
    ]
    weights = [float(column.prior) for column in columns]
    log_odds = np.zeros(len(targets))
    for rows, values, prior in columns:
        log_odds[rows] += prior * values

    def update_coordinate(index: int) -> float:
        (rows, values, prior), (l1, l2, lower_bound) = columns[index], reg_params[index]
        probs = probability(log_odds[rows])
        weighted_values = sample_weights[rows] * values
        curvature = (weighted_values * values) @ (probs * (1 - probs)) + 1e-9
        linear_term = curvature * (weights[index] - prior) + weighted_values @ (
            targets[rows] - probs
        )
        proposed_weight = max(
            lower_bound,
            prior
            + np.sign(linear_term) * max(abs(linear_term) - l1, 0) / (curvature + l2),
        )
        # The quadratic approximation is only valid locally, so cap the change in any row's log-odds at 1.
        max_step = 1 / np.abs(values).max(initial=1)
        step = float(min(max(proposed_weight - weights[index], -max_step), max_step))
        weights[index] += step
        log_odds[rows] += step * values
        return abs(step)

    converged = True
    for sweep in range(MAX_SWEEPS):
        is_full_sweep = converged or sweep % 10 == 0
        active_set = [
            n
            for n, column in enumerate(columns)
            if is_full_sweep or weights[n] != column.prior
        ]
        converged = max(map(update_coordinate, active_set), default=0) < TOLERANCE
        if converged and is_full_sweep:
            break
    return weights[0], weights[1:]
