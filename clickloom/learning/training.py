"""Lossless deduplication of training data into weighted examples."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.scratch import materialize_checkpoint

ROWS_PER_PARTITION = 100_000


def build_weighted_examples(df: DataFrame, features: Sequence[Column]) -> DataFrame:
    """Deduplicate rows, adding a ``features`` vector and the occurrence count as ``weight``.

    Low-cardinality features produce many duplicates, so this greatly reduces the data scanned per iteration.
    Partitioning and sort order depend only on the data, making the fit independent of file layout and cluster.
    """
    weighted_df = materialize_checkpoint(
        df.groupBy(*df.columns).agg(F.count("*").alias("weight"))
    )
    num_partitions = max(1, ceil(weighted_df.count() / ROWS_PER_PARTITION))
    sorted_df = weighted_df.repartition(
        num_partitions, *df.columns
    ).sortWithinPartitions(*df.columns)
    return sorted_df.withColumn(
        "features", array_to_vector(F.array(*features).cast("array<double>"))
    )
