"""Extract candidate rules from the paths to every node in a boosted ensemble of shallow trees."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from clickloom.llm.logistic import probability

LEARNING_RATE = 0.3
# Fraction of rows and features sampled for each tree, to diversify the rules.
SUBSAMPLE_RATE = 0.6
MIN_LEAF_ROWS = 3
LEAF_RIDGE = 1.0


class Condition(NamedTuple):
    """A split condition on the feature at index ``statistic``: ``> threshold`` if ``above``, else its negation."""

    statistic: int
    above: bool
    threshold: float


Rule = tuple[Condition, ...]


def evaluate_rule(rule: Rule, features: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the rows that satisfy every condition in the rule."""
    mask = np.ones(len(features), bool)
    for feature_idx, above, threshold in rule:
        mask &= (features[:, feature_idx] > threshold) == above
    return mask


def fit_tree_rules(
    features: np.ndarray, labels: np.ndarray, trees: int, depth: int, seed: int = 0
) -> list[Rule]:
    """Return rules from gradient-boosted trees, shortest first, keeping the first of any that match the same rows."""
    rng = np.random.default_rng(seed)
    order = np.argsort(features, axis=0, kind="stable").T
    log_odds = np.full(
        len(labels), np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
    )
    paths = []
    for _ in range(trees):
        probs, sample_mask = (
            probability(log_odds),
            rng.random(len(labels)) < SUBSAMPLE_RATE,
        )
        sampled_features = rng.permutation(len(order))[
            : max(1, round(SUBSAMPLE_RATE * len(order)))
        ]
        sorted_rows = {
            int(idx): order[idx][sample_mask[order[idx]]] for idx in sampled_features
        }
        for path, value in _grow_tree(
            (), sorted_rows, features, labels - probs, probs * (1 - probs), depth
        ):
            paths.append(path)
            log_odds += LEARNING_RATE * value * evaluate_rule(path, features)
    unique_rules = {}
    for rule in sorted(
        (_drop_redundant_conditions(path) for path in paths if path), key=len
    ):
        unique_rules.setdefault(
            np.packbits(evaluate_rule(rule, features)).tobytes(), rule
        )
    return list(unique_rules.values())


def _grow_tree(
    path: Rule,
    sorted_rows: dict,
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
) -> Iterator[tuple[Rule, float]]:
    """Yield (path, value) for each node in the subtree at ``path``: the Newton step for leaves, otherwise 0."""
    splits = (
        _find_best_split(idx, rows, features, residuals, hessians)
        for idx, rows in sorted_rows.items()
    )
    gain, feature_idx, threshold = max(splits) if len(path) < depth else (0, None, None)
    if gain <= 0:
        rows = next(iter(sorted_rows.values()))
        yield path, residuals[rows].sum() / (hessians[rows].sum() + LEAF_RIDGE)
        return
    yield path, 0.0
    is_above = features[:, feature_idx] > threshold
    for above in (False, True):
        child_rows = {
            idx: rows[is_above[rows] == above] for idx, rows in sorted_rows.items()
        }
        yield from _grow_tree(
            (*path, Condition(feature_idx, above, threshold)),
            child_rows,
            features,
            residuals,
            hessians,
            depth,
        )


def _find_best_split(
    feature_idx: int,
    rows: np.ndarray,
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[float, int, float]:
    """Return the best split as (gain, feature index, midpoint threshold). ``rows`` must be sorted by the feature."""
    values = features[rows, feature_idx]
    splits = np.flatnonzero(np.diff(values) > 0)
    splits = splits[
        (splits + 1 >= MIN_LEAF_ROWS) & (splits + MIN_LEAF_ROWS < len(rows))
    ]
    if not len(splits):
        return 0.0, feature_idx, 0.0
    cum_residual = np.cumsum(residuals[rows])
    cum_hessian = np.cumsum(hessians[rows])
    left_score = cum_residual[splits] ** 2 / (cum_hessian[splits] + LEAF_RIDGE)
    right_score = (cum_residual[-1] - cum_residual[splits]) ** 2 / (
        cum_hessian[-1] - cum_hessian[splits] + LEAF_RIDGE
    )
    gains = (
        left_score
        + right_score
        - cum_residual[-1] ** 2 / (cum_hessian[-1] + LEAF_RIDGE)
    )
    best_split = splits[gains.argmax()]
    return (
        gains.max(),
        feature_idx,
        float(values[best_split] + values[best_split + 1]) / 2,
    )


def _drop_redundant_conditions(path: Rule) -> Rule:
    """Remove conditions implied by a later condition in the path."""
    return tuple(
        sorted(
            {
                (condition.statistic, condition.above): condition for condition in path
            }.values()
        )
    )
