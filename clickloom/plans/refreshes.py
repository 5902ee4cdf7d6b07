"""Jobs that incrementally refresh a single fact table, and jobs that audit what a refresh recomputes and misses.

The first run on a target is a full load. If ``last_run`` is given, it first loads only the rows synced before that
time to simulate the earlier run.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.times import timestamp
from clickloom.operators.joins import materialize_distinct_keys, lookup, union_all
from clickloom.plans.facts import funnel_count_columns
from clickloom.plans.warehouse import (
    EVENTS,
    FACTS,
    PAGEVIEWS,
    SESSIONS,
    Fact,
    Warehouse,
    filter_events_after,
    get_max_time,
)
from clickloom.settings import DEFAULTS, Settings
from clickloom.sources.tables import Sources


def events_fact_incremental(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    settings: Settings = DEFAULTS,
    last_run: datetime | None = None,
) -> DataFrame:
    """Refresh the stored events fact for recently active users, merging on event ID."""
    return _refresh_fact(
        Warehouse(spark, target_dir, settings), EVENTS, data_dir, last_run
    )


def pageview_sessions_fact_incremental(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    settings: Settings = DEFAULTS,
    last_run: datetime | None = None,
) -> DataFrame:
    """Refresh the stored pageviews fact for recently active users, and return each pageview's session."""
    return _refresh_fact(
        Warehouse(spark, target_dir, settings), PAGEVIEWS, data_dir, last_run
    ).select(
        "pageview_id",
        "user_id",
        "pageview_time",
        "pageview_session_id",
        "session_index",
        "session_sequence_number",
        "session_start_time",
        "session_end_time",
    )


def sessions_fact_incremental(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    settings: Settings = DEFAULTS,
    last_run: datetime | None = None,
) -> DataFrame:
    """Refresh the stored events and sessions facts for recently active users, and return per-session counts."""
    fact_df = _refresh_fact(
        Warehouse(spark, target_dir, settings), SESSIONS, data_dir, last_run
    )
    count_columns = funnel_count_columns(settings)
    return fact_df.select(
        "session_id",
        "user_id",
        "session_start_time",
        "session_sequence_num",
        *count_columns,
        "is_conversion",
    )


def active_users_since_mark(
    spark: SparkSession, data_dir: str, *, last_run: datetime
) -> DataFrame:
    """List, per fact, the users that a refresh after ``last_run`` recomputes, with their historical row counts."""
    sources = Sources(spark, data_dir)
    previous_sources = Sources(spark, data_dir, last_run)
    watermarks = {
        fact: get_max_time(previous_sources.raw(fact.source)) for fact in FACTS
    }
    recent_events = filter_events_after(
        sources.raw("all_events"), min(filter(None, watermarks.values()), default=None)
    )
    activity = union_all(
        [
            recent_events.groupBy("user_id", "event_id").agg(
                F.max("time").alias("time")
            ),
            *(
                sources.raw(fact.source).select("user_id", F.lit(True).alias(fact.name))
                for fact in FACTS
            ),
        ]
    )
    fact_summaries = (
        F.struct(
            F.lit(fact.name).alias("fact"),
            "user_id",
            timestamp(watermark).alias("mark"),
            F.count_if(F.col("time") > timestamp(watermark)).alias("new_events"),
            F.count(fact.name).alias("history_rows"),
        )
        for fact, watermark in watermarks.items()
    )
    per_user = activity.groupBy("user_id").agg(F.array(*fact_summaries).alias("lines"))
    return per_user.select(F.inline("lines")).filter(F.col("new_events") > 0)


def incremental_drift_audit(
    spark: SparkSession, data_dir: str, *, last_run: datetime
) -> DataFrame:
    """List the events that a refresh after ``last_run`` leaves missing or stale, compared with a full rebuild.

    Drift comes from late-arriving rows of users with no newer activity. Run `warehouse_late_data_refresh` to fix it.
    """
    events = Sources(spark, data_dir).raw("all_events")
    if watermark := get_max_time(Sources(spark, data_dir, last_run).raw("all_events")):
        active_users = materialize_distinct_keys(
            filter_events_after(events, watermark), ["user_id"]
        )
        events = lookup(
            events, active_users.withColumn("refreshed", F.lit(True)), ["user_id"]
        )
    else:
        events = events.withColumn("refreshed", F.lit(True))

    # The last run to load any version of an event determines the stored row, so one aggregation computes both sides.
    loaded_in_run = F.when(F.col("refreshed"), 2).when(
        F.col("synced_at") < timestamp(last_run), 1
    )
    version_columns = ("time", "synced_at", "user_id")
    comparison = events.groupBy("event_id").agg(
        F.max(
            F.when(loaded_in_run.isNotNull(), F.struct(loaded_in_run, *version_columns))
        ).alias("stored"),
        F.max(F.struct(*version_columns)).alias("rebuilt"),
    )
    stored = F.col("stored")
    rebuilt = F.col("rebuilt")
    is_match = stored["user_id"].eqNullSafe(rebuilt["user_id"]) & stored[
        "time"
    ].eqNullSafe(rebuilt["time"])
    return comparison.filter(stored.isNull() | ~is_match).select(
        "event_id",
        F.when(stored.isNull(), "missing").otherwise("stale").alias("drift"),
        stored["user_id"].alias("stored_user_id"),
        stored["time"].alias("stored_time"),
        rebuilt["user_id"].alias("rebuilt_user_id"),
        rebuilt["time"].alias("rebuilt_time"),
    )


def _refresh_fact(
    warehouse: Warehouse, fact: Fact, data_dir: str, last_run: datetime | None
) -> DataFrame:
    """Refresh a fact and return its rows. Session counts depend on the stored events, so those are refreshed first."""
    cutoffs = (
        (last_run, None) if last_run and not warehouse.fact(fact).exists else (None,)
    )
    for cutoff in cutoffs:
        sources = Sources(warehouse.spark, data_dir, cutoff)
        if fact is SESSIONS and not (cutoff and warehouse.fact(EVENTS).exists):
            warehouse.refresh(EVENTS, sources)
        table = warehouse.refresh(fact, sources)
    return table.read()
