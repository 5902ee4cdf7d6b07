"""Temporary views that expose the deduplicated sources to SQL users without materializing them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.plans.facts import (
    EVENT_COLUMNS,
    stage_events,
    stage_pageviews,
    stage_sessions,
)
from clickloom.sources.tables import Sources


def events_staged(
    spark: SparkSession, data_dir: str, view: str = "events_staged"
) -> DataFrame:
    """Register a temporary view of events, deduplicated per user and sequenced within each session."""
    events = stage_events(Sources(spark, data_dir).raw("all_events"))
    return _register_view(events.select(*EVENT_COLUMNS, "session_event_sequence"), view)


def pageviews_staged(
    spark: SparkSession, data_dir: str, view: str = "pageviews_staged"
) -> DataFrame:
    """Register a temporary view of deduplicated pageviews, for analyses that do not need sessionization."""
    return _register_view(
        stage_pageviews(Sources(spark, data_dir).raw("pageviews")), view
    )


def sessions_staged(
    spark: SparkSession, data_dir: str, view: str = "sessions_staged"
) -> DataFrame:
    """Register a temporary view of deduplicated, sequenced sessions, including the device columns the fact omits."""
    return _register_view(
        stage_sessions(Sources(spark, data_dir).raw("sessions")), view
    )


def _register_view(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
