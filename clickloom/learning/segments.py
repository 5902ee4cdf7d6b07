"""Behavioural user segmentation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.learning.training import build_weighted_examples
from clickloom.scratch import materialize_checkpoint
from clickloom.session import run_concurrently
from clickloom.settings import DEFAULTS, Settings
from clickloom.sources.tables import Sources

SEEDS = (1, 2, 3)
DECIMALS = 6


def user_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, segments: int = 5
) -> DataFrame:
    """Cluster users by their log-transformed session, pageview, cart, checkout and order counts.

    Cart and order are the first and last funnel steps, and checkout covers all steps in between. Segments are
    numbered from least to most active.
    """
    funnel = settings.funnel_events
    events_by_metric = {
        "pageview_count": [settings.pageview_event],
        "cart_count": funnel[:1],
        "checkout_count": funnel[1:-1],
        "order_count": funnel[-1:],
    }
    counts = (
        F.count_if(F.col("event_table_name").isin(*names)).alias(metric)
        for metric, names in events_by_metric.items()
    )
    events = Sources(spark, data_dir).clean("all_events")
    users = materialize_checkpoint(
        events.groupBy("user_id").agg(
            F.count_distinct("session_id").alias("session_count"), *counts
        )
    )

    feature_cols = users.columns[1:]
    distances = F.array(
        *(
            sum(
                (F.log1p(column) - coordinate) ** 2
                for column, coordinate in zip(feature_cols, centroid, strict=True)
            )
            for centroid in _fit_centroids(users, feature_cols, segments)
        )
    )
    return users.withColumn(
        "segment", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


def _fit_centroids(
    users: DataFrame, feature_cols: Sequence[str], segments: int
) -> list[list[float]]:
    """Run k-means with several seeds and return the centroids of the lowest-cost model."""
    if users.isEmpty():
        return [[0.0] * len(feature_cols)]
    train_df = build_weighted_examples(
        users.select(*feature_cols), [F.log1p(column) for column in feature_cols]
    )
    fit_tasks = (
        partial(KMeans(k=segments, weightCol="weight", seed=seed).fit, train_df)
        for seed in SEEDS
    )
    best_model = min(
        run_concurrently(users.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return sorted(
        (centroid.round(DECIMALS).tolist() for centroid in best_model.clusterCenters()),
        key=sum,
    )
