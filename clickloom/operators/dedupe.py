"""Deduplicate records in an append-only log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("time", "synced_at")
) -> DataFrame:
    """Return the latest record for each key, sorting by ``order_by`` descending with nulls last.

    Spark plans this top-1 as a group limit on both sides of the shuffle. Each map task therefore emits at
    most one row per key, so even a heavily duplicated record does not cause task skew.
    """
    return (
        df.withColumn("_copy", version_rank(keys, order_by))
        .filter("_copy = 1")
        .drop("_copy")
    )


def version_rank(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    """Return the 1-based row number within each key, sorted by ``order_by`` descending."""
    return F.row_number().over(_latest_first_window(keys, order_by))


def find_superseded_positions(log_df: DataFrame, key: str) -> DataFrame:
    """Return ``key``, ``user_id`` and ``time`` for record versions whose user or time differs from the latest version.

    Only these columns and the sync time are shuffled, but all versions of a record land in the same partition,
    so the input must not have hot keys.
    """
    position = F.struct("user_id", "time")
    latest_first = _latest_first_window(
        [key], ["time", "synced_at", "user_id"]
    ).rowsBetween(Window.unboundedPreceding, 0)
    is_superseded = F.first(position).over(latest_first) != position
    return (
        log_df.select(key, "user_id", "time", is_superseded.alias("_moved"))
        .filter("_moved")
        .drop("_moved")
    )


def _latest_first_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*map(F.desc_nulls_last, order_by))
