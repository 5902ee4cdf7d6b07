"""Transformations that build the events, pageviews and sessions facts from raw source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.channels import channel
from clickloom.functions.events import funnel_position, is_conversion
from clickloom.functions.text import surrogate_key
from clickloom.functions.times import epoch_seconds
from clickloom.functions.values import flag
from clickloom.operators.dedupe import (
    find_superseded_positions,
    version_rank,
    get_latest_records,
)
from clickloom.operators.joins import union_all
from clickloom.operators.sessionize import sessionize
from clickloom.operators.slicing import KeyProfile, is_large, profile_keys, spread
from clickloom.operators.timeline import Ordering, Timeline, with_row_number
from clickloom.scratch import materialize_parquet
from clickloom.settings import DEFAULTS, Settings

EVENT_COLUMN_RENAMES = {"event_table_name": "event_name", "time": "event_time"}
PAGEVIEW_COLUMN_RENAMES = {"event_id": "pageview_id", "time": "pageview_time"}
SESSION_COLUMN_RENAMES = {
    "time": "session_start_time",
    "library": "session_source",
    "device": "device_model",
}

EVENT_COLUMNS = ("event_id", "user_id", "session_id", "event_name", "event_time")
EVENTS_FACT_COLUMNS = (
    *EVENT_COLUMNS,
    "session_event_sequence",
    "funnel_position",
    "is_conversion",
)
DEVICE_COLUMNS = ("session_source", "platform", "device_type", "device_model")

USER_EVENT_KEYS = ["user_id", "event_id"]
EVENT_VERSION_COLUMNS = ["event_time", "synced_at"]
SESSION_EVENT_ORDERING = Ordering(["user_id", "session_id"], ["event_time", "event_id"])


def stage_events(events: DataFrame) -> DataFrame:
    """Keep the latest version of each event per user and add its sequence number within the session.

    For large inputs, both steps share one shuffle by user. Hot users are shuffled once per step to mitigate skew.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return get_latest_records(df, USER_EVENT_KEYS).withColumnsRenamed(
            EVENT_COLUMN_RENAMES
        )

    if not is_large(events):
        return sequence_events(deduplicate(events))
    profile = profile_keys(events, "user_id")
    is_hot = F.xxhash64("user_id").isin(profile.hot_hashes)
    by_user = spread(events.filter(~is_hot), ["user_id"], profile.size)
    unskewed = deduplicate(by_user).withColumn(
        "session_event_sequence", F.row_number().over(SESSION_EVENT_ORDERING.window())
    )
    return (
        unskewed.unionByName(sequence_events(deduplicate(events.filter(is_hot))))
        if profile.hot_hashes
        else unskewed
    )


def events_fact(
    events: DataFrame, settings: Settings = DEFAULTS, *, one_per_event: bool = False
) -> DataFrame:
    """Build the events fact by adding the funnel position and conversion flag to the output of `stage_events`.

    An event resent after a login appears under both users. Set ``one_per_event`` to keep only
    the latest version, as required when merging on ``event_id``.
    """
    staged = _stage_unique_events(events) if one_per_event else stage_events(events)
    return label_events(staged, settings).select(*EVENTS_FACT_COLUMNS)


def _stage_unique_events(events: DataFrame) -> DataFrame:
    """Return the latest staged row per event. Both deduplication steps share a shuffle unless an event ID is hot."""
    if not (profile := _profile_if_unskewed(events, "event_id")):
        return get_latest_records(
            stage_events(events), ["event_id"], EVENT_VERSION_COLUMNS
        )
    per_user = get_latest_records(
        spread(events, ["event_id"], profile.size), USER_EVENT_KEYS
    ).withColumnsRenamed(EVENT_COLUMN_RENAMES)
    flagged = per_user.withColumn(
        "_latest", version_rank(["event_id"], EVENT_VERSION_COLUMNS) == 1
    )
    return sequence_events(flagged).filter("_latest").drop("_latest")


def _profile_if_unskewed(df: DataFrame, key: str) -> KeyProfile | None:
    """Return the profile of ``key`` if the input is large and has no hot keys, otherwise None."""
    profile = profile_keys(df, key) if is_large(df) else None
    return profile if profile and not profile.hot_hashes else None


def prepare_events_for_counts(
    events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate and label raw events for session counts, skipping the events fact's sequence numbers."""
    return label_events(get_latest_records(events, USER_EVENT_KEYS), settings)


def label_events(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Rename raw event columns to match the fact schema and add ``funnel_position`` and ``is_conversion``."""
    event_name = F.col("event_name")
    return events.withColumnsRenamed(EVENT_COLUMN_RENAMES).withColumns(
        {
            "funnel_position": funnel_position(event_name, settings.funnel_events),
            "is_conversion": is_conversion(event_name, settings.conversion_events),
        }
    )


def sequence_events(events: DataFrame) -> DataFrame:
    return with_row_number(
        events,
        SESSION_EVENT_ORDERING.keys,
        SESSION_EVENT_ORDERING.order,
        "session_event_sequence",
    )


def stage_pageviews(pageviews: DataFrame) -> DataFrame:
    """Return the latest version of each pageview, preserving any site-specific columns."""
    return rename_pageview_columns(get_latest_records(pageviews, ["event_id"]))


def pageviews_fact(pageviews: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Deduplicate pageviews and sessionize them by inactivity gap, adding each session's key and boundaries.

    For large, wide inputs, full rows are shuffled only once, by user. Superseded versions are found on a narrow
    projection and removed from the timelines with tombstones. Inputs with a hot event ID are deduplicated first instead.
    """
    if not _is_wide(pageviews) or not (
        profile := _profile_if_unskewed(pageviews, "event_id")
    ):
        return sessionize_pageviews(stage_pageviews(pageviews), settings)
    positions = spread(
        pageviews.select(*USER_EVENT_KEYS, "time", "synced_at"),
        ["event_id"],
        profile.size,
    )
    tombstones = materialize_parquet(
        find_superseded_positions(positions, "event_id")
    ).withColumn("_struck", F.lit(True))
    versions = union_all([pageviews, tombstones]).withColumnsRenamed(
        PAGEVIEW_COLUMN_RENAMES
    )
    timeline = (
        _build_pageview_timeline(versions)
        .spread_out()
        .one_per_place("synced_at", "_struck")
    )
    return _with_session_columns(
        timeline, rename_pageview_columns(pageviews).columns, settings
    )


def _is_wide(df: DataFrame) -> bool:
    """Return whether `find_superseded_positions` shuffles fewer than half of the input's columns."""
    return len(df.columns) > 2 * len((*USER_EVENT_KEYS, *EVENT_VERSION_COLUMNS))


def rename_pageview_columns(pageviews: DataFrame) -> DataFrame:
    """Rename and reorder raw pageview columns to match the fact schema."""
    renamed = pageviews.withColumnsRenamed(PAGEVIEW_COLUMN_RENAMES).drop("synced_at")
    return _move_columns_first(
        renamed, "pageview_id", "user_id", "session_id", "pageview_time"
    )


def sessionize_pageviews(
    pageviews: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Set the nine session columns of the pageviews fact. They are null if the user ID or timestamp is null."""
    return _with_session_columns(
        _build_pageview_timeline(pageviews).computed_once().spread_out(),
        pageviews.columns,
        settings,
    )


def _has_user_and_time() -> Column:
    return F.col("user_id").isNotNull() & F.col("pageview_time").isNotNull()


def _build_pageview_timeline(pageviews: DataFrame) -> Timeline:
    # Salt rows that have a null user or timestamp with their own ID, avoiding both skew and a second scan.
    salted = pageviews.withColumn(
        "_alone", F.when(~_has_user_and_time(), F.col("pageview_id"))
    )
    return Timeline.of(salted, ["user_id", "_alone"], ["pageview_time", "pageview_id"])


def _with_session_columns(
    timeline: Timeline, columns: list[str], settings: Settings
) -> DataFrame:
    can_sessionize = _has_user_and_time()
    session_columns = {
        "pageview_session_id": surrogate_key("user_id", "session_index"),
        "session_index": F.col("session_index"),
        "session_sequence_number": F.col("session_sequence_number"),
        "session_start_time": F.col("session_first.time"),
        "session_end_time": F.col("session_last.time"),
        "session_first_pageview_id": F.col("session_first.id"),
        "session_last_pageview_id": F.col("session_last.id"),
        "session_start_epoch": epoch_seconds("session_first.time"),
        "session_end_epoch": epoch_seconds("session_last.time"),
    }
    return sessionize(timeline, settings.session_gap_seconds).rows.select(
        *(name for name in columns if name not in session_columns),
        *(
            F.when(can_sessionize, value).alias(name)
            for name, value in session_columns.items()
        ),
    )


def stage_sessions(sessions: DataFrame) -> DataFrame:
    """Return the latest version of each session with all its attributes and a per-user sequence number."""
    return sequence_sessions(_deduplicate_sessions(sessions))


def _deduplicate_sessions(sessions: DataFrame) -> DataFrame:
    """Keep each session's latest version. Map-side deduplication sorts whole input splits, so it only helps with skew."""
    if profile := _profile_if_unskewed(sessions, "session_id"):
        sessions = spread(sessions, ["session_id"], profile.size)
    return (
        get_latest_records(sessions, ["session_id"])
        .withColumnsRenamed(SESSION_COLUMN_RENAMES)
        .drop("synced_at")
    )


def sequence_sessions(sessions: DataFrame) -> DataFrame:
    return with_row_number(
        sessions,
        ["user_id"],
        ["session_start_time", "session_id"],
        "session_sequence_num",
    )


def sessions_fact(
    sessions: DataFrame, events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the sessions fact with attribution windows, funnel counts, a conversion flag and a marketing channel.

    ``events`` must come from the events fact or from `prepare_events_for_counts`.
    """
    start = F.col("session_start_time")
    days = settings.attribution_days
    windows = {
        f"conversion_lookback_{days}d": start - settings.attribution_window,
        f"conversion_lookforward_{days}d": start + settings.attribution_window,
    }
    # Join the counts before sequencing so the join reuses the deduplication shuffle on session ID.
    with_counts = with_funnel_counts(
        _deduplicate_sessions(sessions).drop(*DEVICE_COLUMNS), events, settings
    )
    fact_df = (
        sequence_sessions(with_counts)
        .withColumns(windows)
        .withColumn("channel", channel(settings.own_domain))
    )
    return _move_columns_first(
        fact_df,
        "session_id",
        "user_id",
        "session_sequence_num",
        "session_start_time",
        *windows,
    )


def funnel_count_columns(settings: Settings) -> list[str]:
    return [f"funnel_position_{step}" for step in settings.funnel_steps]


def with_funnel_counts(
    sessions: DataFrame, events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add ``funnel_position_<n>``, ``conversion_cnt`` and ``is_conversion`` from labelled events.

    The counts are null for a session without events in the conversion scope. The columns follow the
    configured funnel, not the data, so the table's schema does not depend on which steps occurred.
    """
    position = F.col("funnel_position")
    in_scope = (
        events.filter(position > 0) if settings.conversion_scope == "funnel" else events
    )
    counts = in_scope.groupBy("session_id", "user_id").agg(
        *(
            F.count_if(position == step).alias(name)
            for step, name in enumerate(funnel_count_columns(settings), 1)
        ),
        F.count_if("is_conversion").alias("conversion_cnt"),
    )
    counts = counts.withColumnsRenamed({"session_id": "_session", "user_id": "_user"})
    # A range predicate keeps user_id out of the join keys, so sessions partitioned by ID are not reshuffled.
    join_condition = (F.col("session_id") == F.col("_session")) & F.col(
        "user_id"
    ).between(F.col("_user"), F.col("_user"))
    joined = _move_columns_first(
        sessions.join(counts, join_condition, "left").drop("_session", "_user"),
        "session_id",
        "user_id",
    )
    return joined.withColumn("is_conversion", flag(F.col("conversion_cnt") > 0))


def _move_columns_first(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(*columns, *(name for name in df.columns if name not in columns))
