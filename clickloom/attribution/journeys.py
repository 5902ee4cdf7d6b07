"""Touchpoint transformations and jobs for analyzing conversion journeys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.channels import PAID_CHANNELS, channel
from clickloom.functions.times import days_between, timestamp
from clickloom.functions.values import flag
from clickloom.operators.joins import semi_join
from clickloom.operators.range_join import (
    BLOCK_ROWS,
    block_index,
    join_blocks,
    range_join,
)
from clickloom.operators.time_windows import (
    TimedRows,
    WindowAggregate,
    window_max,
    look_ahead,
    look_back,
    window_min,
    total,
)
from clickloom.operators.timeline import (
    MAX,
    MIN,
    SUM,
    SlicedWindowFunction,
    Ordering,
    Timeline,
    previous_row,
    running_aggregate,
)
from clickloom.scratch import materialize_checkpoint
from clickloom.settings import DEFAULTS, Settings
from clickloom.sources.tables import Sources

PATH_SEPARATOR = " > "
TOUCH_ORDER = ["time", "session_id"]


def build_touchpoints(
    sources: Sources, settings: Settings, attributes: Sequence[str] = ()
) -> DataFrame:
    """Return cleaned sessions with ``channel``, the ``converted`` flag and any extra attribute columns."""
    sessions = sources.clean("sessions", channel=channel(settings.own_domain))
    touchpoints = sessions.select(
        "user_id", "session_id", "time", "channel", *attributes
    )
    return with_conversion_flag(
        touchpoints, sources.events_named(settings.session_conversion_events)
    )


def with_conversion_flag(
    sessions: DataFrame, conversion_events: DataFrame
) -> DataFrame:
    """Add ``converted``, which is true if a conversion event matches on user id and session id."""
    converted_keys = (
        conversion_events.select("user_id", "session_id")
        .distinct()
        .withColumn("converted", F.lit(True))
    )
    return sessions.join(converted_keys, ["user_id", "session_id"], "left").fillna(
        False, ["converted"]
    )


def filter_to_converting_users(sessions: DataFrame) -> DataFrame:
    """Keep converting users' sessions, as only these can be a conversion's touchpoints. Most visitors never convert."""
    return semi_join(sessions, sessions.filter("converted"), ["user_id"])


def aggregate_touchpoints_per_conversion(
    sessions: DataFrame, settings: Settings, **aggregates: WindowAggregate
) -> DataFrame:
    """Return converting sessions with aggregates over their touchpoints, avoiding a pairwise join."""
    conversions = TimedRows(sessions.filter("converted"), "session_id")
    return look_back(
        conversions,
        TimedRows(sessions, "session_id"),
        ["user_id"],
        settings.attribution_window,
        **aggregates,
    )


def get_sessions_through_first_conversion(
    sessions: DataFrame, **window_functions: SlicedWindowFunction
) -> DataFrame:
    """Return each user's sessions up to and including the first conversion, with the given window functions applied."""
    timeline = Timeline.of(sessions, ["user_id"], TOUCH_ORDER)
    windowed_sessions = timeline.measure(
        _won=running_aggregate(MAX, F.col("converted"), inclusive=False),
        **window_functions,
    ).rows
    return windowed_sessions.filter(~F.col("_won").eqNullSafe(True)).drop("_won")


def touches_before_conversion(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the touchpoints of each converting session, with their sequence number and channel."""
    sessions = filter_to_converting_users(
        materialize_checkpoint(build_touchpoints(Sources(spark, data_dir), settings))
    )
    conversions = sessions.filter("converted").select(
        "user_id",
        F.col("session_id").alias("conversion_session_id"),
        F.col("time").alias("conversion_time"),
    )
    window_end = F.col("conversion_time")
    pairs = range_join(
        conversions,
        TimedRows(sessions, "session_id"),
        ["user_id"],
        window_end - settings.attribution_window,
        window_end,
    )
    return pairs.select(
        "conversion_session_id",
        F.col("session_id").alias("touch_session_id"),
        "user_id",
        F.col("time").alias("touch_time"),
        F.col("point_number").cast("int").alias("touch_number"),
        F.col("point_count").alias("touch_count"),
        "channel",
    )


def conversions_after_paid_touch(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """For each paid session, count the user's conversions in the attribution window starting at that session."""
    is_paid = F.col("channel").isin(*PAID_CHANNELS)
    sessions = materialize_checkpoint(
        build_touchpoints(Sources(spark, data_dir), settings).filter(
            is_paid | F.col("converted")
        )
    )
    paid_sessions = look_ahead(
        TimedRows(sessions.filter(is_paid), "session_id"),
        TimedRows(sessions.filter("converted"), "session_id"),
        ["user_id"],
        settings.attribution_window,
        conversions=total(F.lit(1)),
        first=window_min(F.struct(*TOUCH_ORDER)),
    )
    return paid_sessions.select(
        "session_id",
        "user_id",
        F.col("time").alias("touch_time"),
        "channel",
        F.zeroifnull("conversions").alias("conversions"),
        F.col("first.session_id").alias("first_conversion_session_id"),
    )


def paid_touch_conversion_lag(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the distribution of whole days from a touchpoint to the user's next conversion, per paid channel.

    The lag has no upper limit. ``observed_touches`` counts the touchpoints for which that lag day had fully
    elapsed at the last sync, and ``converted_share`` is their cumulative conversion rate through that day.
    The lag at which it plateaus indicates how long an attribution window the channel needs.
    """
    sources = Sources(spark, data_dir)
    is_paid = F.col("channel").isin(*PAID_CHANNELS)
    sessions = materialize_checkpoint(
        build_touchpoints(sources, settings).filter(is_paid | F.col("converted"))
    )
    next_conversion = running_aggregate(
        MIN, F.when(F.col("converted"), F.col("time")), backward=True
    )
    timeline = Timeline.of(sessions, ["user_id"], ["time", "converted", "session_id"])
    paid_sessions = timeline.measure(next_conversion=next_conversion).rows.filter(
        is_paid
    )

    # A touchpoint counts as converted from its lag day, and is censored from all counts on its first incomplete day.
    lag_days = F.floor(days_between("time", "next_conversion"))
    censor_day = F.floor(
        days_between("time", timestamp(sources.sync_span("sessions")[1]))
    )
    converted_flag = flag(lag_days < censor_day)
    one = F.lit(1)
    zero = F.lit(0)
    deltas = paid_sessions.select(
        "channel",
        F.stack(
            F.lit(2),
            lag_days,
            one,
            converted_flag,
            zero,
            censor_day,
            zero,
            -converted_flag,
            one,
        ),
    )
    deltas_by_day = (
        deltas.toDF("channel", "lag_days", "touches", "won", "gone")
        .dropna()
        .groupBy("channel", "lag_days")
    )
    lag_ordering = Ordering(["channel"], ["lag_days"])
    observed_count = F.sum("gone").over(lag_ordering.whole()) - F.sum("gone").over(
        lag_ordering.so_far()
    )
    return (
        deltas_by_day.agg(
            *(F.sum(name).alias(name) for name in ("touches", "won", "gone"))
        )
        .select(
            "channel",
            F.col("lag_days").cast("int"),
            "touches",
            observed_count.alias("observed_touches"),
            F.try_divide(
                F.sum("won").over(lag_ordering.so_far()), observed_count
            ).alias("converted_share"),
        )
        .filter("touches > 0")
    )


def conversion_paths(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count conversions by channel path, collapsing consecutive duplicate channels.

    Each user's runs of same-channel sessions are numbered once, so a path is a range of run numbers. Runs are
    grouped into bounded blocks and each distinct range is sliced from them, so cost scales with path length.
    """
    sessions = filter_to_converting_users(
        materialize_checkpoint(build_touchpoints(Sources(spark, data_dir), settings))
    )
    is_run_start = ~F.col("channel").eqNullSafe(F.col("previous.channel"))
    timeline = Timeline.of(sessions, ["user_id"], TOUCH_ORDER).measure(
        previous=previous_row("channel")
    )
    runs = materialize_checkpoint(
        timeline.measure(
            run=running_aggregate(SUM, flag(is_run_start))
        ).rows.withColumn("run", F.col("run") - 1)
    )

    run_index = F.col("run")
    range_keys = ["user_id", "first_run", "last_run"]
    run_ranges = (
        aggregate_touchpoints_per_conversion(
            runs,
            settings,
            first_run=window_min(run_index),
            last_run=window_max(run_index),
            touches=total(F.lit(1)),
        )
        .groupBy(*range_keys)
        .agg(F.count("*").alias("conversions"), F.sum("touches").alias("touches"))
    )
    avg_touches = F.sum("touches") / F.sum("conversions")
    paths = _with_channel_path(run_ranges, runs.filter(is_run_start))
    return paths.groupBy("path").agg(
        F.sum("conversions").alias("conversions"), avg_touches.alias("avg_touches")
    )


def _with_channel_path(run_ranges: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the channel ``path`` from each range's ``first_run`` to its ``last_run``, given one row per run.

    Each block collects at most `BLOCK_ROWS` runs, and each range collects only the segments of its own path.
    """
    channels = F.sort_array(F.collect_list(F.struct("run", "channel")))["channel"]
    blocks = runs.groupBy("user_id", block_index("run").alias("_block")).agg(
        channels.alias("channels")
    )

    block_start = F.col("_block") * BLOCK_ROWS
    start = F.greatest("first_run", block_start)
    length = F.least(F.col("last_run") - start + 1, F.lit(BLOCK_ROWS))
    segment = F.array_join(
        F.slice("channels", (start - block_start + 1).cast("int"), length.cast("int")),
        PATH_SEPARATOR,
    )
    segments = F.sort_array(F.collect_list(F.struct("_block", segment.alias("text"))))
    overlaps = join_blocks(run_ranges, blocks, ["user_id"], "first_run", "last_run")
    return overlaps.groupBy(*run_ranges.columns).agg(
        F.array_join(segments["text"], PATH_SEPARATOR).alias("path")
    )
