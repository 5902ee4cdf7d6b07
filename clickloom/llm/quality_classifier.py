"""An interpretable quality classifier: a sparse ensemble of rules over text statistics.

Candidate rules are extracted from decision trees, selected by lasso and compiled to one Spark expression. Training
uses a bounded sample of statistics; scoring is one pass over the corpus without a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.columns import sigmoid
from clickloom.llm.labels import MAX_LABELLED_ROWS, sample_labelled_texts
from clickloom.llm.logistic import Feature, fit_logistic
from clickloom.llm.text_statistics import STATISTICS, text_statistics
from clickloom.llm.tree_rules import Condition, Rule, evaluate_rule, fit_tree_rules


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log-odds of high quality are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def score(self, statistics: Column) -> Column:
        """Compile the rules to a scoring expression over a `text_statistics` struct."""

        def to_expr(condition: Condition) -> Column:
            value = statistics[STATISTICS[condition.statistic]]
            return (
                value > condition.threshold
                if condition.above
                else value <= condition.threshold
            )

        terms = (
            F.when(reduce(and_, map(to_expr, rule)), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return sigmoid(sum(terms, F.lit(self.intercept)))

    def describe(self) -> list[str]:
        """Return one line per rule, sorted by descending absolute weight."""
        return [
            f"{weight:+.2f} if "
            + " and ".join(
                f"{STATISTICS[i]} {'>' if above else '<='} {threshold:.4g}"
                for i, above, threshold in rule
            )
            for rule, weight in sorted(
                self.weights.items(), key=lambda item: -abs(item[1])
            )
        ]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_LABELLED_ROWS,
    num_trees: int = 40,
    max_depth: int = 3,
    lasso: float = 1.0,
) -> RuleEnsemble:
    """Fit a rule ensemble to ``labels.quality`` on at most ``max_rows`` texts. A larger ``lasso`` selects fewer rules.

    Single-class labels produce no rules and a constant score. With no labels, the score is 0.5.
    """
    sample = sample_labelled_texts(docs, labels, "quality", max_rows).select(
        "label", text_statistics("text").alias("of")
    )
    matrix = np.column_stack(
        [
            column.to_numpy()
            for column in sample.select("label", "of.*").toArrow().columns
        ]
    )
    matrix = np.asfortranarray(matrix[np.lexsort(matrix.T)])
    targets, statistics = matrix[:, 0], matrix[:, 1:]
    rules = fit_tree_rules(statistics, targets, num_trees, max_depth)

    # Collapse rows that match the same rules into one weighted sample.
    rule_matches = np.array(
        [evaluate_rule(rule, statistics) for rule in [(), *rules]]
    ).T
    _, first_indices, groups, counts = np.unique(
        np.packbits(rule_matches, axis=1), True, True, True, axis=0
    )
    features = [Feature.of(column) for column in rule_matches[first_indices, 1:].T]
    intercept, weights = fit_logistic(
        features, np.bincount(groups.ravel(), targets) / counts, counts, lasso=lasso
    )
    return RuleEnsemble(
        intercept,
        {rule: weight for rule, weight in zip(rules, weights, strict=True) if weight},
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add ``statistics`` and ``score`` (0 to 1) columns, replacing any existing columns with those names.

    Only ``text`` is read, so duplicate rows get the same score. Null text is treated as empty.
    """
    with_statistics = docs.withColumn("statistics", text_statistics("text"))
    return with_statistics.withColumn("score", model.score(F.col("statistics")))
