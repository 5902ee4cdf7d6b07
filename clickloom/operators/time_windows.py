"""Sliding time windows: for each anchor row, aggregate the facts with the same key that fall in its window.

Joining anchors to facts would emit every pair, which is quadratic for a hot key. Instead, time is bucketed
into periods exactly as long as the window. Each window is then a suffix of one period plus a prefix of the
next, that is, one backward and one forward running aggregate. The work is linear, any `MergeableAggregate`
is supported, and sums are never subtracted from each other, so floating-point results stay accurate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.times import MICROSECOND, epoch_micros
from clickloom.operators.joins import union_all
from clickloom.operators.timeline import (
    MAX,
    MIN,
    SUM,
    MergeableAggregate,
    Timeline,
    running_aggregate,
)

# Decayed values are scaled relative to the start of their period, so the factor must stay within a double's range.
MAX_HALF_LIVES = 400


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate over the facts in a window. The result is null if the window has no non-null values."""

    fold: MergeableAggregate
    value: Column
    half_life: timedelta | None = None

    def scaled(self, value: Column, shift_micros: Column) -> Column:
        """Rescale ``value`` for exponential decay, moving it ``shift_micros`` closer to the anchor.

        Without a half-life, the value is returned unchanged.
        """
        return (
            value * F.pow(2.0, shift_micros / (self.half_life / MICROSECOND))
            if self.half_life
            else value
        )


def total(value: Column, half_life: timedelta | None = None) -> WindowAggregate:
    """Sum ``value`` with optional exponential decay: a fact's weight halves for every ``half_life`` from the anchor."""
    return WindowAggregate(SUM, value, half_life)


def window_min(value: Column) -> WindowAggregate:
    return WindowAggregate(MIN, value)


def window_max(value: Column) -> WindowAggregate:
    return WindowAggregate(MAX, value)


@dataclass(frozen=True)
class TimedRows:
    """A DataFrame with a non-null ``time`` column, and the name of its unique id column."""

    rows: DataFrame
    id: str


def look_back(
    anchors: TimedRows,
    facts: TimedRows,
    keys: Sequence[str],
    width: timedelta,
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Return the anchors with aggregates of the facts in ``[time - width, time]``, both bounds inclusive."""
    return _aggregate_windows(
        anchors, facts, keys, width // MICROSECOND, aggregates, ahead=False
    )


def look_ahead(
    anchors: TimedRows,
    facts: TimedRows,
    keys: Sequence[str],
    width: timedelta,
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Return the anchors with aggregates of the facts in ``[time, time + width]``, both bounds inclusive."""
    return _aggregate_windows(
        anchors, facts, keys, width // MICROSECOND, aggregates, ahead=True
    )


def _aggregate_windows(
    anchors: TimedRows,
    facts: TimedRows,
    keys: Sequence[str],
    width: int,
    aggregates: dict[str, WindowAggregate],
    ahead: bool,
) -> DataFrame:
    if any(
        agg.half_life and width * MICROSECOND > MAX_HALF_LIVES * agg.half_life
        for agg in aggregates.values()
    ):
        raise ValueError(f"A window may span at most {MAX_HALF_LIVES} half-lives")
    period_micros = width + 1
    lookback_micros = 0 if ahead else width
    decay_sign = -1 if ahead else 1
    offset = F.col("_offset")
    in_next_period = F.col("_in_next_period")

    # Position each anchor at the start of its window. Emit each fact twice: in its own period, where it
    # contributes to anchors sorted before it, and in the previous period, where it contributes to those after it.
    anchors_df = _with_period_offset(
        anchors, epoch_micros("time") - lookback_micros, period_micros
    ).withColumn("_is_fact", F.lit(False))
    exploded_facts_df = (
        _with_period_offset(facts, epoch_micros("time"), period_micros)
        .withColumn("_in_next_period", F.explode(F.lit([0, 1])))
        .select(
            *keys,
            (F.col("_period") - in_next_period).alias("_period"),
            "_offset",
            "_id",
            "_in_next_period",
            F.lit(True).alias("_is_fact"),
            *(
                agg.scaled(
                    agg.value, decay_sign * (offset + in_next_period * period_micros)
                ).alias(name)
                for name, agg in aggregates.items()
            ),
        )
    )

    partial_aggs, result_cols = {}, []
    for name, agg in aggregates.items():
        partial_aggs[f"_early_{name}"] = running_aggregate(
            agg.fold, F.when(in_next_period == 0, F.col(name)), backward=True
        )
        partial_aggs[f"_late_{name}"] = running_aggregate(
            agg.fold, F.when(in_next_period == 1, F.col(name))
        )
        merged = agg.fold.merge(F.col(f"_early_{name}"), F.col(f"_late_{name}"))
        result_cols.append(
            agg.scaled(merged, -decay_sign * (offset + lookback_micros)).alias(name)
        )
    timeline = Timeline.of(
        union_all([anchors_df, exploded_facts_df]),
        [*keys, "_period"],
        ["_offset", "_is_fact", "_id"],
    )
    return (
        timeline.measure(**partial_aggs)
        .rows.filter(~F.col("_is_fact"))
        .select(*anchors.rows.columns, *result_cols)
    )


def _with_period_offset(
    timed_rows: TimedRows, micros: Column, period_micros: int
) -> DataFrame:
    """Add the ``_period`` containing ``micros``, the ``_offset`` within that period, and an ``_id``.

    The id is hashed so that it has the same type for anchors and facts.
    """
    offset = F.pmod(micros, F.lit(period_micros))
    period_index = F.call_function("div", micros - offset, F.lit(period_micros))
    return timed_rows.rows.withColumns(
        {"_period": period_index, "_offset": offset, "_id": F.xxhash64(timed_rows.id)}
    )
