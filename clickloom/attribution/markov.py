"""Attribution by removal effect in a first-order Markov chain of channels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.attribution.journeys import (
    build_touchpoints,
    get_sessions_through_first_conversion,
)
from clickloom.operators.timeline import next_row, row_number
from clickloom.scratch import materialize_checkpoint
from clickloom.settings import DEFAULTS, Settings
from clickloom.sources.tables import Sources


def attribution_markov_removal(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each channel's removal effect: the relative drop in conversion probability without it.

    A journey is a user's sessions through the first conversion; one that enters a removed channel never converts.
    Spark aggregates the transition counts (at most 126 rows for seven channels), and the chain is then solved
    exactly on the driver.
    """
    sessions = materialize_checkpoint(
        build_touchpoints(Sources(spark, data_dir), settings)
    )
    journeys = get_sessions_through_first_conversion(
        sessions, number=row_number(), next=next_row("channel")
    )
    next_channel = F.when(~F.col("converted"), F.col("next.channel")).alias("onward")
    transitions = (
        journeys.groupBy(
            "channel",
            (F.col("number") == 1).alias("is_entry"),
            "converted",
            next_channel,
        )
        .count()
        .collect()
    )

    channels = sorted({transition.channel for transition in transitions})
    entries, visits, conversions = np.zeros((3, len(channels)))
    transition_counts = np.zeros((len(channels), len(channels)))
    for name, is_entry, converted, next_name, count in transitions:
        state = channels.index(name)
        visits[state] += count
        entries[state] += count * is_entry
        conversions[state] += count * converted
        if next_name is not None:
            transition_counts[state, channels.index(next_name)] += count

    def compute_conversion_probability(removed_channel: str | None) -> float:
        """Solve ``visits * p = conversions + transition_counts @ p``, optionally with one channel removed.

        Every observed journey terminates, so the solution is unique.
        """
        active_mask = np.array([name != removed_channel for name in channels])
        state_probabilities = np.linalg.solve(
            np.diag(visits) - transition_counts * active_mask[:, None],
            conversions * active_mask,
        )
        return float(entries @ state_probabilities / entries.sum())

    columns = {
        "channel": pa.array(channels, pa.string()),
        "base_probability": np.array(
            [compute_conversion_probability(None) for _ in channels]
        ),
        "removed_probability": np.array(
            [compute_conversion_probability(name) for name in channels]
        ),
    }
    probabilities = spark.createDataFrame(pa.table(columns))
    return probabilities.withColumn(
        "removal_effect", 1 - F.try_divide("removed_probability", "base_probability")
    )
