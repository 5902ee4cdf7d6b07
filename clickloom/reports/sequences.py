"""Sequential pattern mining on the events that precede an order."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators.joins import lookup
from clickloom.scratch import materialize_checkpoint
from clickloom.settings import DEFAULTS, Settings
from clickloom.sources.tables import Sources

SESSION_KEYS = ["user_id", "session_id"]


def frequent_event_sequences(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    min_support: float = 0.01,
) -> DataFrame:
    """Find the sequences of two or three events that often precede an order, as candidates for a funnel.

    Only non-pageview events before a session's first order are considered. A session supports a sequence if it
    contains it as a subsequence, contiguous or not. ``support`` is a fraction of all sessions with an order.
    """
    name, position = F.col("name"), F.col("position")
    events = (
        Sources(spark, data_dir)
        .clean("all_events")
        .select(
            *SESSION_KEYS,
            F.col("event_table_name").alias("name"),
            F.struct("time", "event_id").alias("position"),
        )
        .filter(F.col("session_id").isNotNull() & (name != settings.pageview_event))
    )
    first_orders = (
        events.filter(name == settings.funnel_events[-1])
        .groupBy(*SESSION_KEYS)
        .agg(F.min(position).alias("order"))
    )
    events_up_to_order = materialize_checkpoint(
        lookup(events, first_orders, SESSION_KEYS, "inner").filter(
            position <= F.col("order")
        )
    )
    total_sessions = events_up_to_order.filter(position == F.col("order")).count()

    threshold = Fraction(str(min_support))
    is_frequent = (
        F.col("session_count") * threshold.denominator
        >= total_sessions * threshold.numerator
    )
    sequences = find_frequent_subsequences(
        events_up_to_order.filter(position < F.col("order")).drop("order"), is_frequent
    )
    return sequences.withColumn(
        "support", F.try_divide("session_count", F.lit(total_sessions))
    )


def find_frequent_subsequences(events: DataFrame, is_frequent: Column) -> DataFrame:
    """Return the ``name`` subsequences of length 2 or 3 whose ``session_count`` satisfies ``is_frequent``.

    A session contains (a, b, c) if and only if the first b after its first a precedes its last c. This avoids
    collecting full event lists: each session needs only the first and last position of each frequent name.
    """
    position = F.col("position")
    bounds = events.groupBy(*SESSION_KEYS, "name").agg(
        F.min(position).alias("first"), F.max(position).alias("last")
    )
    frequent_names = (
        bounds.groupBy("name")
        .agg(F.count("*").alias("session_count"))
        .filter(is_frequent)
    )
    session_bounds = (
        lookup(bounds, frequent_names, ["name"], "left_semi")
        .groupBy(*SESSION_KEYS)
        .agg(F.collect_list(F.struct("name", "first", "last")).alias("outline"))
    )
    preceding_names = F.filter("outline", lambda other: other["first"] < position)[
        "name"
    ]
    pairs = (
        lookup(events, session_bounds, SESSION_KEYS, "inner")
        .filter(F.array_contains("outline.name", F.col("name")))
        .select(
            *SESSION_KEYS,
            F.explode(preceding_names).alias("event_1"),
            F.col("name").alias("event_2"),
            position,
        )
        .groupBy(*SESSION_KEYS, "event_1", "event_2")
        .agg(F.min(position).alias("position"))
    )
    following_names = F.filter("outline", lambda other: other["last"] > position)[
        "name"
    ]
    third_event_or_null = F.explode(
        F.array_append(following_names, F.lit(None).cast("string"))
    )
    return (
        lookup(pairs, session_bounds, SESSION_KEYS, "inner")
        .select("event_1", "event_2", third_event_or_null.alias("event_3"))
        .groupBy("event_1", "event_2", "event_3")
        .agg(F.count("*").alias("session_count"))
        .filter(is_frequent)
    )
