"""Gap-based session reports: duration, event assignment and reconciliation with the tracker's sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.text import surrogate_key
from clickloom.operators.joins import lookup
from clickloom.operators.sessionize import (
    build_session_fragments,
    aggregate_sessions,
    merge_fragments,
    with_enclosing_session,
    with_session_index,
)
from clickloom.scratch import materialize_checkpoint
from clickloom.settings import DEFAULTS, Settings
from clickloom.sources.tables import Sources


def build_pageview_sessions(sources: Sources, settings: Settings) -> DataFrame:
    return aggregate_sessions(
        sources.clean("pageviews"), ["user_id"], settings.session_gap_seconds
    )


def session_duration_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the count, depth and duration of pageview sessions by start date."""
    sessions = build_pageview_sessions(Sources(spark, data_dir), settings)
    return sessions.groupBy(F.to_date("start_time").alias("day")).agg(
        F.count("*").alias("session_count"),
        F.sum("size").alias("pageview_count"),
        F.avg("duration_seconds").alias("avg_duration_seconds"),
        F.max("duration_seconds").alias("max_duration_seconds"),
    )


def server_events_sessionized(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign server-side events, which have no session id, to the user's pageview session active at event time.

    Events that match no session are kept, with null session columns.
    """
    sources = Sources(spark, data_dir)
    events = sources.events_where(F.col("session_id").isNull())
    sessionized = with_enclosing_session(
        events, build_pageview_sessions(sources, settings), ["user_id"]
    )
    session_key = F.when(
        F.col("session_index").isNotNull(), surrogate_key("user_id", "session_index")
    )
    return sessionized.select(
        "event_id",
        "user_id",
        F.col("event_table_name").alias("event_name"),
        F.col("time").alias("event_time"),
        session_key.alias("pageview_session_id"),
        "session_index",
        F.col("start_time").alias("session_start_time"),
        F.col("end_time").alias("session_end_time"),
    )


def mobile_sessionization(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild sessions with the tracker's inactivity gaps: between pageviews on web, between any events on mobile.

    An event's ``kind`` comes from its cookie session's ``library``; events with no cookie session are dropped.
    """
    sources = Sources(spark, data_dir)
    platform = F.when(F.col("library") == "mobile", "mobile").otherwise("web")
    session_platforms = sources.clean("sessions").select(
        "session_id", platform.alias("kind")
    )
    is_mobile = F.col("kind") == "mobile"
    events = lookup(
        sources.clean("all_events").dropna(subset=["session_id"]),
        session_platforms,
        ["session_id"],
        "inner",
    )
    activity = events.filter(
        is_mobile | (F.col("event_table_name") == settings.pageview_event)
    )
    gap = F.when(is_mobile, settings.mobile_gap_seconds).otherwise(
        settings.session_gap_seconds
    )
    return aggregate_sessions(activity, ["user_id", "kind"], gap).select(
        "user_id",
        "kind",
        "session_index",
        "start_time",
        "end_time",
        F.col("size").alias("event_count"),
    )


def session_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a bridge table between the tracker's cookie sessions and gap-based sessions, flagging splits and merges."""
    gap = settings.session_gap_seconds
    cell_keys = ["user_id", "cell"]
    fragments = materialize_checkpoint(
        build_session_fragments(
            Sources(spark, data_dir).clean("pageviews"), ["user_id", "session_id"], gap
        )
    )
    cell_sessions = with_session_index(
        merge_fragments(fragments, cell_keys), ["user_id"], gap
    ).select(*cell_keys, "session_index")
    sessionized = lookup(
        fragments.dropna(subset=["session_id"]), cell_sessions, cell_keys
    )
    bridge_keys = ["user_id", "session_index", "session_id"]
    measures = (
        "size AS pageview_count",
        "start_time AS first_time",
        "end_time AS last_time",
    )
    bridge = materialize_checkpoint(
        merge_fragments(sessionized, bridge_keys).selectExpr(*bridge_keys, *measures)
    )
    flagged = bridge
    for flag_name, keys in {
        "is_split": ["session_id"],
        "is_merged": ["user_id", "session_index"],
    }.items():
        duplicate_keys = (
            bridge.groupBy(*keys)
            .agg((F.count("*") > 1).alias(flag_name))
            .filter(flag_name)
        )
        flagged = lookup(flagged, duplicate_keys, keys).fillna(False, [flag_name])
    return flagged
