"""Funnel conversion, timing and drop-off reports."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.channels import channel
from clickloom.functions.events import funnel_position
from clickloom.functions.times import seconds_between, truncate_to_week
from clickloom.functions.values import flag
from clickloom.identity.resolution import get_latest_migrations, resolve_users
from clickloom.operators.time_windows import TimedRows, look_ahead, window_min
from clickloom.operators.timeline import (
    MIN,
    SUM,
    Timeline,
    row_number,
    running_aggregate,
)
from clickloom.plans.facts import funnel_count_columns, label_events, with_funnel_counts
from clickloom.reports.pages import PAGE_KEYS
from clickloom.scratch import materialize_checkpoint
from clickloom.settings import DEFAULTS, Settings
from clickloom.sources.tables import Sources

SESSION_KEYS = ["user_id", "session_id"]


def read_funnel_events(sources: Sources, settings: Settings) -> DataFrame:
    """Return the cleaned funnel events with their ``step`` number."""
    step = funnel_position(F.col("event_table_name"), settings.funnel_events)
    return sources.events_named(settings.funnel_events).select(
        "event_id", *SESSION_KEYS, "time", step.alias("step")
    )


def step_time_columns(settings: Settings) -> list[str]:
    return [f"step_{step}_time" for step in settings.funnel_steps]


def build_funnel_attempts(
    events: DataFrame, keys: Sequence[str], settings: Settings
) -> DataFrame:
    """For each first-step event, return the earliest times at which the same key reaches each step in order.

    Steps are processed in reverse, and each event takes the earliest subsequent times of the remaining steps.
    This needs one running minimum per step over a single sort and avoids a self-join on events. Equal
    timestamps count as in order, and a step that is never reached is null.
    """
    timeline = Timeline.of(
        materialize_checkpoint(events), keys, ["time", "step", "event_id"]
    )
    time_columns = step_time_columns(settings)
    for step in reversed(settings.funnel_steps[1:]):
        source_columns = {
            time_columns[step - 1]: "time",
            **{column: column for column in time_columns[step:]},
        }
        at_step = F.col("step") == step
        timeline = timeline.measure(
            **{
                name: running_aggregate(
                    MIN, F.when(at_step, F.col(source)), backward=True
                )
                for name, source in source_columns.items()
            }
        )
    return timeline.rows.filter(F.col("step") == 1).select(
        *keys, F.col("time").alias(time_columns[0]), *time_columns[1:]
    )


def funnel_step_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report event, session and user counts for each funnel step, with step-to-step conversion rates.

    Each step is counted independently of earlier steps, so a rate may exceed 1.
    """
    events = read_funnel_events(Sources(spark, data_dir), settings)
    per_user = events.groupBy("step", "user_id").agg(
        F.count("*").alias("events"), F.count_distinct("session_id").alias("sessions")
    )
    counts_by_unit = {
        "event": F.col("events"),
        "session": F.col("sessions"),
        "user": F.lit(1),
    }

    def count_at_step(unit: str, step: int) -> Column:
        return F.zeroifnull(F.sum(F.when(F.col("step") == step, counts_by_unit[unit])))

    step_metrics = (
        F.struct(
            F.lit(step).alias("funnel_position"),
            F.lit(name).alias("event_name"),
            *(
                count_at_step(unit, step).alias(f"{unit}_count")
                for unit in counts_by_unit
            ),
            *(
                F.try_divide(count_at_step(u, step), count_at_step(u, step - 1)).alias(
                    f"{u}_rate"
                )
                for u in ("session", "user")
            ),
        )
        for step, name in enumerate(settings.funnel_events, start=1)
    )
    return per_user.agg(F.array(*step_metrics).alias("lines")).select(F.inline("lines"))


def funnel_ordered_in_session(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find how far each session gets through the funnel when the steps must happen in order."""
    events = read_funnel_events(Sources(spark, data_dir), settings).filter(
        F.col("session_id").isNotNull()
    )
    time_columns = step_time_columns(settings)
    earliest_times = (
        build_funnel_attempts(events, SESSION_KEYS, settings)
        .groupBy(*SESSION_KEYS)
        .agg(*(F.min(c).alias(c) for c in time_columns))
    )
    return earliest_times.withColumn(
        "steps_reached", sum(flag(F.col(name).isNotNull()) for name in time_columns)
    )


def funnel_across_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each resolved user's furthest ordered funnel attempt within the attribution window.

    Every first-step event starts an attempt, regardless of session or device. ``entry_time`` is the start of the
    earliest attempt that reaches the most steps.
    """
    sources = Sources(spark, data_dir)
    events = resolve_users(
        read_funnel_events(sources, settings),
        get_latest_migrations(sources.raw("user_migrations")),
    )
    entry_time = F.col("step_1_time")
    steps_reached = sum(
        flag(F.col(name) <= entry_time + settings.attribution_window)
        for name in step_time_columns(settings)
    )
    best_attempt = F.min(
        F.struct((-steps_reached).alias("shortfall"), entry_time.alias("entry"))
    )
    return (
        build_funnel_attempts(events, ["user_id"], settings)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("attempts"),
            F.max(steps_reached).alias("steps_reached"),
            best_attempt["entry"].alias("entry_time"),
        )
    )


def funnel_by_channel_device(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break the session funnel down by marketing channel and device type."""
    sources = Sources(spark, data_dir)
    sessions = sources.clean("sessions", channel=channel(settings.own_domain))
    events = label_events(sources.events_named(settings.funnel_events), settings)
    count_columns = enumerate(funnel_count_columns(settings), start=1)
    sessions_per_step = (
        F.count_if(F.col(column) > 0).alias(f"step_{step}_sessions")
        for step, column in count_columns
    )
    sessions_with_counts = with_funnel_counts(sessions, events, settings)
    return sessions_with_counts.groupBy("channel", "device_type").agg(
        F.count("*").alias("session_count"), *sessions_per_step
    )


def funnel_step_timing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the time between consecutive funnel steps within a session, by week.

    The median and 90th percentile are exact. They use the nearest-rank method on a sliced timeline, so a week's
    durations never have to fit in a single task.
    """
    transitions = (
        F.struct(
            F.lit(step).alias("to_step"),
            seconds_between(start_column, end_column).alias("wait"),
        )
        for step, (start_column, end_column) in enumerate(
            pairwise(step_time_columns(settings)), start=2
        )
    )
    durations = (
        funnel_ordered_in_session(spark, data_dir, settings)
        .select(
            *SESSION_KEYS,
            truncate_to_week("step_1_time").alias("week"),
            F.inline(
                F.array(*transitions).cast("array<struct<to_step: int, wait: double>>")
            ),
        )
        .filter(F.col("wait").isNotNull())
    )
    timeline = Timeline.of(
        materialize_checkpoint(durations), ["week", "to_step"], ["wait", *SESSION_KEYS]
    )
    ranked = timeline.measure(
        rank=row_number(), from_end=running_aggregate(SUM, F.lit(1), backward=True)
    ).rows
    group_size = F.col("rank") + F.col("from_end") - 1

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("rank") * 100 >= group_size * percent, F.col("wait")))

    return ranked.groupBy("week", "to_step").agg(
        F.count("*").alias("session_count"),
        F.avg("wait").alias("avg_seconds"),
        percentile(50).alias("median_seconds"),
        percentile(90).alias("p90_seconds"),
    )


def funnel_drop_off_pages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the exit pages of sessions that enter the funnel but do not complete it, by last step reached.

    Drop-off sessions with no pageviews have null page columns and ``has_pageview`` set to false.
    """
    progress = funnel_ordered_in_session(spark, data_dir, settings)
    drop_offs = progress.filter(F.col("steps_reached") < len(settings.funnel_events))
    last_page = F.max_by(F.struct(*PAGE_KEYS), F.struct("time", "event_id"))
    exit_pages = (
        Sources(spark, data_dir)
        .clean("pageviews")
        .groupBy(*SESSION_KEYS)
        .agg(last_page.alias("page"))
    )
    return (
        drop_offs.join(exit_pages, SESSION_KEYS, "left")
        .select(
            "user_id",
            "steps_reached",
            "page.*",
            F.isnotnull("page").alias("has_pageview"),
        )
        .groupBy("steps_reached", *PAGE_KEYS, "has_pageview")
        .agg(
            F.count("*").alias("session_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
    )


def abandoned_carts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List sessions that abandoned a cart, with the last known cart value and the recovery time, if any.

    The first funnel step is treated as add-to-cart and the last as the order. ``recovered_time`` is the time of the
    user's earliest order within the attribution window after the last add-to-cart, in any session or without one.
    """
    sources = Sources(spark, data_dir)
    add_event = settings.funnel_events[0]
    order_event = settings.funnel_events[-1]
    name = F.col("event_table_name")
    time = F.col("time")
    events = materialize_checkpoint(
        sources.events_named([add_event, order_event]).drop("synced_at")
    )
    carts = (
        events.filter(F.col("session_id").isNotNull())
        .groupBy(*SESSION_KEYS)
        .agg(
            F.max(F.when(name == add_event, time)).alias("time"),
            F.max(F.when(name == order_event, time)).alias("last_order"),
        )
        .filter(
            time.isNotNull()
            & (F.col("last_order").isNull() | (F.col("last_order") < time))
        )
    )
    carts_with_recovery = look_ahead(
        TimedRows(carts, "session_id"),
        TimedRows(events.filter(name == order_event), "event_id"),
        ["user_id"],
        settings.attribution_window,
        recovered_time=window_min(time),
    )
    pageviews = sources.clean("pageviews").withColumnRenamed(
        "gtm_cart_data_cart_value", "cart_value"
    )
    cart_values = (
        pageviews.filter("session_id IS NOT NULL AND cart_value IS NOT NULL")
        .groupBy(*SESSION_KEYS)
        .agg(F.max_by("cart_value", F.struct("time", "event_id")).alias("cart_value"))
    )
    carts_with_values = carts_with_recovery.join(cart_values, SESSION_KEYS, "left")
    return carts_with_values.select(
        *SESSION_KEYS, time.alias("last_add_time"), "cart_value", "recovered_time"
    )
