"""Streaming jobs that monitor funnel counts, channel counts and paid-touch conversions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.attribution.rules import MATCHED_COLUMNS, apply_channel_rules
from clickloom.functions.channels import PAID_CHANNELS, channel
from clickloom.functions.events import funnel_position, is_conversion
from clickloom.functions.times import (
    MICROSECOND,
    truncate_to_hour,
    seconds_between,
    truncate_to_week,
)
from clickloom.functions.values import unpivot_values
from clickloom.operators.joins import among, semi_join, union_all
from clickloom.operators.range_join import range_join
from clickloom.operators.time_windows import TimedRows
from clickloom.operators.timeline import Timeline, next_row
from clickloom.scratch import resolve_output_dir, materialize_parquet
from clickloom.session import get_shuffle_partitions
from clickloom.settings import DEFAULTS, Settings
from clickloom.sources.channel_rules import get_active_rules
from clickloom.sources.tables import Sources, filter_usable
from clickloom.storage.layouts import ByWeek, Distributed
from clickloom.storage.table import collect_partition_names
from clickloom.streaming.batches import (
    MicroBatch,
    latest_record_agg,
    run_stream,
    get_week_partitions_in_range,
)

FUNNEL_HOUR_KEYS = ["hour_start", "funnel_position"]
MATCH_KEYS = ["user_id", "session_id", "event_id"]


def stream_funnel_hourly(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain exact distinct event and user counts per funnel step and event-time hour.

    Ids are deduplicated per step and hour and counted incrementally, so an hour never has to be recomputed.
    """
    metric_columns = {"event_count": "event_id", "user_count": "user_id"}
    layout = ByWeek("hour_start")

    def upsert_counts(counts: DataFrame, batch: MicroBatch) -> None:
        batch.merge(
            batch.table("counts"),
            layout,
            counts,
            FUNNEL_HOUR_KEYS,
            collect_partition_names(counts, layout.partition()),
        )

    event_name = F.col("event_table_name")
    funnel_events = (
        Sources(spark, data_dir)
        .stream("all_events")
        .filter(event_name.isin(*settings.funnel_events))
    )
    unpivoted = funnel_events.select(
        truncate_to_hour("time"),
        funnel_position(event_name, settings.funnel_events),
        unpivot_values(metric_columns),
    )
    distinct_ids = (
        unpivoted.toDF(*FUNNEL_HOUR_KEYS, "counter", "id").dropna().distinct()
    )
    aggs = (
        F.count_if(F.col("counter") == metric).alias(metric)
        for metric in metric_columns
    )
    job_dir = f"{resolve_output_dir(spark, target_dir)}/stream_funnel_hourly"
    return run_stream(
        distinct_ids.groupBy(*FUNNEL_HOUR_KEYS).agg(*aggs),
        job_dir,
        upsert_counts,
        "counts",
    )


def stream_channel_daily(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    rules_dir: str | None = None,
) -> DataFrame:
    """Maintain daily session counts per channel using the stored channel rules, retracting superseded versions.

    Counts are recomputed for all ``days`` that any current or previous version of the batch's sessions falls on.
    """
    sources = Sources(spark, data_dir)

    def recompute_counts(updates: DataFrame, batch: MicroBatch) -> None:
        days = materialize_parquet(
            updates.select(F.explode("days").alias("day")).distinct()
        )
        weeks = collect_partition_names(days, truncate_to_week("day"))
        labelled = apply_channel_rules(
            updates.select("session_id", "latest.*"),
            get_active_rules(sources, rules_dir),
        )
        session_channels = labelled.select(
            "session_id", F.to_date("time").alias("day"), "channel"
        )
        sessions = batch.merge(
            batch.table("sessions"),
            ByWeek("day"),
            session_channels,
            ["session_id"],
            weeks,
        )
        counts = (
            among(sessions.read(weeks), days)
            .groupBy("day", "channel")
            .agg(F.count("*").alias("session_count"))
        )
        batch.merge(batch.table("counts"), ByWeek("day"), counts, days, weeks)

    by_session = filter_usable(sources.stream("sessions")).groupBy("session_id")
    updates = by_session.agg(
        latest_record_agg(*MATCHED_COLUMNS),
        F.collect_set(F.to_date("time")).alias("days"),
    )
    return run_stream(
        updates,
        f"{resolve_output_dir(spark, target_dir)}/stream_channel_daily",
        recompute_counts,
        "counts",
    )


def stream_paid_touch_conversions(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Join a stream of conversion events to the preceding paid sessions within the attribution window.

    All record versions are considered, and each match keeps its minimum ``lag_seconds``. New sessions are joined to
    all conversions in range, and new conversions to previously seen sessions, so no pair is generated twice.
    """
    sources = Sources(spark, data_dir)
    window = settings.attribution_window
    layout = Distributed(
        "event_id", "event_id", get_shuffle_partitions(spark), skewed=True
    )

    def get_touches(df: DataFrame) -> DataFrame:
        return df.drop("event_id").dropna()

    def get_conversions(df: DataFrame) -> DataFrame:
        return df.drop("session_id").dropna()

    def upsert_matches(batch_df: DataFrame, batch: MicroBatch) -> None:
        history = batch.merge(
            batch.table("sightings"), ByWeek("time"), batch_df, batch_df.limit(0), ()
        )
        matches, partitions = batch.table("matches"), None
        if matches.exists:
            candidates = materialize_parquet(
                semi_join(
                    history.read(
                        get_week_partitions_in_range(batch_df, window, window)
                    ),
                    batch_df,
                    ["user_id"],
                )
            )
            existing_touches = materialize_parquet(
                get_touches(candidates).subtract(get_touches(batch_df))
            )
            lags = _compute_conversion_lags(
                get_touches(batch_df), get_conversions(candidates), window
            ).union(
                _compute_conversion_lags(
                    existing_touches, get_conversions(batch_df), window
                )
            )
            lags = materialize_parquet(lags)
            partitions = collect_partition_names(lags, matches.layout.partition())
            lags = lags.union(among(matches.read(partitions), lags.select(*MATCH_KEYS)))
        else:
            lags = _compute_conversion_lags(
                get_touches(batch_df), get_conversions(batch_df), window
            )
        min_lags = lags.groupBy(*MATCH_KEYS).agg(
            F.min("lag_seconds").alias("lag_seconds")
        )
        batch.merge(matches, layout, min_lags, MATCH_KEYS, partitions)

    is_paid = channel(settings.own_domain).isin(*PAID_CHANNELS)
    is_conversion_event = is_conversion(
        F.col("event_table_name"), settings.conversion_events
    )
    combined_df = union_all(
        [
            sources.stream("sessions")
            .filter(is_paid)
            .select("user_id", "session_id", "time"),
            sources.stream("all_events")
            .filter(is_conversion_event)
            .select("user_id", "event_id", "time"),
        ]
    )
    job_dir = f"{resolve_output_dir(spark, target_dir)}/stream_paid_touch_conversions"
    return run_stream(
        filter_usable(combined_df).distinct(), job_dir, upsert_matches, "matches"
    )


def _compute_conversion_lags(
    paid_sessions: DataFrame, conversions: DataFrame, window: timedelta
) -> DataFrame:
    """Compute each conversion's lag from the closest preceding version of each paid session within the window.

    A version is valid only until the session's next one, so sessions with many versions do not cause join fan-out.
    """
    versions = (
        Timeline.of(paid_sessions, ["user_id", "session_id"], ["time"])
        .measure(next=next_row("time"))
        .rows
    )
    valid_until = F.least(F.col("time") + window, F.col("next.time") - MICROSECOND)
    intervals = versions.select(
        "user_id",
        "session_id",
        F.col("time").alias("since"),
        valid_until.alias("until"),
    )
    pairs = range_join(
        intervals,
        TimedRows(conversions, "event_id"),
        ["user_id"],
        F.col("since"),
        F.col("until"),
    )
    return pairs.select(
        *MATCH_KEYS, seconds_between("since", "time").alias("lag_seconds")
    )
