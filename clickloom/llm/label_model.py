"""Weak supervision label model that estimates labeler accuracies from vote agreement, without ground truth."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from clickloom.llm.logistic import probability

# Priors for labeler accuracy and the positive rate, and their strength as a pseudo-count of votes.
PRIOR_ACCURACY = 0.85
PRIOR_SHARE = 0.3
PRIOR_VOTES = 20
# Labelers are assumed to beat chance, which makes the classes identifiable. The positive rate stays below 0.5 so
# candidates with no positive votes are rejected, and above zero so rare types can still be detected.
ACCURACY_RANGE = (0.55, 0.99)
SHARE_RANGE = (0.2, 0.4)
MAX_STEPS, TOLERANCE = 500, 1e-8


class LabelModel(NamedTuple):
    """Model of conditionally independent labelers, each with its own accuracy. ``share`` is the positive rate."""

    share: float
    accuracies: np.ndarray

    @property
    def intercept(self) -> float:
        return float(np.log(self.share / (1 - self.share)))

    @property
    def vote_weights(self) -> np.ndarray:
        return np.log(self.accuracies / (1 - self.accuracies))

    def posteriors(self, votes: np.ndarray, known_positive: np.ndarray) -> np.ndarray:
        return np.where(
            known_positive, 1.0, probability(self.intercept + votes @ self.vote_weights)
        )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, known_positive: np.ndarray
) -> LabelModel:
    """Fit the model by expectation-maximisation over the distinct rows of ``votes``, weighted by ``counts``."""
    model = LabelModel(PRIOR_SHARE, np.full(votes.shape[1], PRIOR_ACCURACY))
    for _ in range(MAX_STEPS):
        expected_positives = counts * model.posteriors(votes, known_positive)
        expected_correct = expected_positives @ (votes > 0) + (
            counts - expected_positives
        ) @ (votes < 0)
        accuracies = (expected_correct + PRIOR_VOTES * PRIOR_ACCURACY) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        positive_rate = (expected_positives.sum() + PRIOR_VOTES * PRIOR_SHARE) / (
            counts.sum() + PRIOR_VOTES
        )
        previous = model
        model = LabelModel(
            float(np.clip(positive_rate, *SHARE_RANGE)),
            np.clip(accuracies, *ACCURACY_RANGE),
        )
        if np.abs(np.hstack(model) - np.hstack(previous)).max() < TOLERANCE:
            break
    return model
