"""Gap-based sessionization: a row more than ``gap`` whole seconds after the previous row starts a new session.

A *fragment* is a partial session: a group of one key's rows known to belong to the same session, summarized
by ``start_time``, ``end_time`` and ``size``. Sessions are built by merging fragments, so the only window that
spans a whole key has its input bounded by the time range (one row per ``gap``), regardless of the key's
traffic. ``gap`` is a number, or a column that is functionally dependent on the keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.times import epoch_seconds
from clickloom.functions.values import flag
from clickloom.operators.joins import lookup
from clickloom.operators.slicing import SLICE
from clickloom.operators.timeline import Ordering, Timeline

Gap = int | Column


def build_session_fragments(
    df: DataFrame, keys: Sequence[str], gap: Gap, *extra_aggs: Column
) -> DataFrame:
    """Pre-aggregate rows into one fragment per key and ``gap``-second bucket (``cell``), with any extra aggregates."""
    buckets = df.groupBy(*keys, F.floor(epoch_seconds("time") / gap).alias("cell"))
    bounds = F.min("time").alias("start_time"), F.max("time").alias("end_time")
    return buckets.agg(*bounds, F.count("*").alias("size"), *extra_aggs)


def merge_fragments(
    fragments: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge fragments into one per key. All fragments of a key must belong to the same session."""
    bounds = F.min("start_time").alias("start_time"), F.max("end_time").alias(
        "end_time"
    )
    return fragments.groupBy(*keys).agg(
        *bounds, F.sum("size").alias("size"), *extra_aggs
    )


def with_session_index(
    fragments: DataFrame, keys: Sequence[str], gap: Gap
) -> DataFrame:
    """Add each fragment's zero-based ``session_index`` within its key. Fragments may overlap."""
    ordering = Ordering(keys, ["start_time"])
    max_previous_end = F.max("end_time").over(ordering.so_far(inclusive=False))
    flagged_df = fragments.withColumn(
        "_opens", _session_start_flag("start_time", max_previous_end, gap)
    )
    return flagged_df.withColumn(
        "session_index", F.sum("_opens").over(ordering.window())
    ).drop("_opens")


def merge_into_sessions(
    fragments: DataFrame, keys: Sequence[str], gap: Gap, *extra_aggs: Column
) -> DataFrame:
    """Merge fragments into one row per session, adding ``session_index`` and ``duration_seconds``.

    The duration is computed from start and end times floored to whole seconds.
    """
    sessions = merge_fragments(
        with_session_index(fragments, keys, gap), [*keys, "session_index"], *extra_aggs
    )
    return sessions.withColumn(
        "duration_seconds", epoch_seconds("end_time") - epoch_seconds("start_time")
    )


def aggregate_sessions(
    df: DataFrame, keys: Sequence[str], gap: Gap, entry: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``df`` into one row per session (see `merge_into_sessions`). ``time`` must be non-null.

    If ``entry`` columns are given, the ``entry`` struct holds their values from the session's earliest row,
    with ties broken by those columns.
    """
    extra_aggs = []
    if entry:
        df = df.withColumn("entry", F.struct("time", *entry))
        extra_aggs.append(F.min("entry").alias("entry"))
    return merge_into_sessions(
        build_session_fragments(df, keys, gap, *extra_aggs), keys, gap, *extra_aggs
    )


def with_enclosing_session(
    df: DataFrame, sessions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Range-join each row to the `aggregate_sessions` row that contains its ``time``. Unmatched rows get nulls.

    Sessions are exploded to one row per day they span, so each row is only compared with that day's sessions.
    """
    sessions_by_day = sessions.withColumn(
        "_day", F.explode(F.sequence(F.to_date("start_time"), F.to_date("end_time")))
    )
    in_session = F.col("time").between(F.col("start_time"), F.col("end_time"))
    return lookup(
        df.withColumn("_day", F.to_date("time")),
        sessions_by_day,
        [*keys, "_day"],
        only_if=in_session,
    ).drop("_day")


def sessionize(timeline: Timeline, gap: Gap) -> Timeline:
    """Assign a session to every row of a timeline ordered by a non-null time and an id.

    Adds ``session_index`` (zero-based), ``session_sequence_number`` (one-based), and the structs
    ``session_first`` and ``session_last`` with the ``time`` and ``id`` of the session's first and last rows.
    All windows use the timeline's ordering, so the rows are sorted only once.
    """
    time_col, id_col = timeline.order
    ordering = timeline.within_slices
    window = ordering.window()
    running_window = ordering.so_far()
    time_and_id = F.struct(F.col(time_col).alias("time"), F.col(id_col).alias("id"))
    seconds = F.col("_second")
    row_num = F.col("_number")
    boundary_cols = {
        "_number": F.row_number().over(window),
        "_opens": flag(seconds - F.lag(seconds).over(window) > gap),
        "_closes": F.lead(F.lit(False), 1, True).over(window)
        | (F.lead(seconds).over(window) - seconds > gap),
    }
    is_session_start = (row_num == 1) | (F.col("_opens") == 1)
    df = (
        timeline.sliced_rows.withColumn("_second", epoch_seconds(time_col))
        .withColumns(boundary_cols)
        .withColumn("_last", F.when(F.col("_closes"), time_and_id))
        .withColumns(
            {
                "session_index": F.sum("_opens").over(running_window),
                "session_sequence_number": row_num
                - F.max(F.when(is_session_start, row_num)).over(running_window)
                + 1,
                "session_first": F.last(
                    F.when(is_session_start, time_and_id), ignorenulls=True
                ).over(running_window),
                "session_last": F.coalesce(
                    "_last", F.expr("lead(_last) IGNORE NULLS").over(window)
                ),
            }
        )
        .drop("_second", "_last", *boundary_cols)
    )
    if timeline.has_hot_keys:
        df = _merge_sessions_across_slices(
            timeline.with_carries(
                df, _get_slice_boundary_sessions(timeline, time_and_id, gap)
            )
        )
    return replace(timeline, sliced_rows=df, hot_part=None)


def _get_slice_boundary_sessions(
    timeline: Timeline, time_and_id: Column, gap: Gap
) -> DataFrame:
    """Return the first (``_head``) and last (``_tail``) session of each hot slice, computed across all slices."""
    slice_keys = timeline.within_slices.keys
    hot_df = timeline.hot_rows.select(
        *slice_keys, time_and_id.alias("point"), time_and_id["time"].alias("time")
    )
    fragments = build_session_fragments(
        hot_df,
        slice_keys,
        gap,
        F.min("point").alias("first"),
        F.max("point").alias("last"),
    )
    session_ordering = Ordering([*timeline.keys, "session_index"], [SLICE, "cell"])
    session_info = F.struct(
        "session_index",
        F.sum("size")
        .over(session_ordering.so_far(inclusive=False))
        .alias("rows_before"),
        F.min("first").over(session_ordering.whole()).alias("session_first"),
        F.max("last").over(session_ordering.whole()).alias("session_last"),
    )
    return (
        with_session_index(fragments, timeline.keys, gap)
        .withColumn("placement", session_info)
        .groupBy(*slice_keys)
        .agg(F.min("placement").alias("_head"), F.max("placement").alias("_tail"))
    )


def _merge_sessions_across_slices(df: DataFrame) -> DataFrame:
    """Merge sessions that cross slice boundaries. Only a slice's first and last sessions can extend beyond it."""
    global_index = F.col("session_index") + F.zeroifnull("_head.session_index")
    head = F.when(F.col("session_index") == 0, F.col("_head"))
    tail = F.when(global_index == F.col("_tail.session_index"), F.col("_tail"))
    corrected_cols = {
        "session_index": global_index,
        "session_sequence_number": (
            F.col("session_sequence_number") + F.zeroifnull(head["rows_before"])
        ).cast("int"),
        "session_first": F.coalesce(head["session_first"], "session_first"),
        "session_last": F.coalesce(tail["session_last"], "session_last"),
    }
    return df.withColumns(corrected_cols).drop("_head", "_tail")


def _session_start_flag(time_col: str, previous_time: Column, gap: Gap) -> Column:
    return flag(epoch_seconds(time_col) - epoch_seconds(previous_time) > gap)
