"""Logistic regression with reproducible scores."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.learning.training import build_weighted_examples
from clickloom.operators.joins import lookup
from clickloom.scratch import materialize_parquet

DECIMALS = 4
PRIOR_ROWS = 10
# Smoothing strength: a category's observed lift gets half weight at this many expected positives.
PRIOR_POSITIVES = 10
LIFT_FOLDS = 8


@dataclass(frozen=True)
class LogisticModel:
    features: Sequence[Column]
    weights: Sequence[float]
    intercept: float

    def probability(self) -> Column:
        terms = (
            weight * feature
            for weight, feature in zip(self.weights, self.features, strict=True)
        )
        return 1 / (
            1
            + F.exp(
                -F.aggregate(
                    F.array(*terms), F.lit(self.intercept), lambda acc, term: acc + term
                )
            )
        )


def fit_logistic(
    df: DataFrame,
    features: Sequence[Column],
    label_col: str,
    non_negative: bool = False,
) -> LogisticModel:
    """Fit a logistic regression to a boolean label, with an L2 penalty that decreases with the row count.

    ``df`` should contain only the label and the columns used by the features. Weights are rounded to remove
    floating-point noise from nondeterministic aggregation order. If either class is missing, the model
    predicts the smoothed base rate.
    """
    train_df = build_weighted_examples(df, features).withColumn(
        "label", F.col(label_col).cast("double")
    )
    row_count, positive_count = (
        train_df.agg(F.sum("weight"), F.sum(F.col("weight") * F.col("label")))
        .fillna(0)
        .first()
    )
    if positive_count in (0, row_count):
        return LogisticModel(
            features,
            [0.0] * len(features),
            log((positive_count + 1) / (row_count - positive_count + 1)),
        )

    estimator = LogisticRegression(weightCol="weight", regParam=PRIOR_ROWS / row_count)
    if non_negative:
        estimator.setLowerBoundsOnCoefficients(
            Matrices.dense(1, len(features), [0.0] * len(features))
        )
    model = estimator.fit(train_df)
    return LogisticModel(
        features,
        model.coefficients.toArray().round(DECIMALS).tolist(),
        round(model.intercept, DECIMALS),
    )


def target_encode(
    df: DataFrame,
    columns: Sequence[str],
    label_col: str,
    is_training: Column,
    id_col: str,
) -> DataFrame:
    """Replace each categorical value with its smoothed log lift over the training base rate.

    Encodings are joined, so columns can have any cardinality. Rare or unseen values get a log lift near 0.
    Training rows are encoded out of fold to prevent target leakage.
    """
    df = df.withColumn(
        "_fold",
        F.when(is_training, F.pmod(F.xxhash64(id_col), F.lit(LIFT_FOLDS))).cast("int"),
    )
    train_df = df.filter(is_training).withColumn(
        label_col, F.col(label_col).cast("int")
    )
    (base_rate,) = train_df.agg(F.zeroifnull(F.avg(label_col))).first()

    def compute_out_of_fold_lift(fold: int) -> Column:
        outcome = F.when(F.col("_fold") != fold, F.col(label_col))
        expected_positives = F.count(outcome) * base_rate
        return F.log(
            (F.zeroifnull(F.sum(outcome)) + PRIOR_POSITIVES)
            / (expected_positives + PRIOR_POSITIVES)
        )

    by_category = train_df.unpivot(
        ["_fold", label_col], list(columns), "name", "value"
    ).groupBy("name", "value")
    lifts = materialize_parquet(
        by_category.agg(
            F.array(*map(compute_out_of_fold_lift, range(LIFT_FOLDS + 1))).alias(
                "_lifts"
            )
        )
    )
    encoded_value = F.zeroifnull(
        F.get("_lifts", F.coalesce("_fold", F.lit(LIFT_FOLDS)))
    )
    for column in columns:
        column_lifts = lifts.filter(F.col("name") == column).select(
            F.col("value").alias(column), "_lifts"
        )
        df = (
            lookup(df, column_lifts, [column])
            .withColumn(column, encoded_value)
            .drop("_lifts")
        )
    return df.drop("_fold")
