"""Referential integrity checks between source tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators.joins import union_all
from clickloom.settings import DEFAULTS, Settings
from clickloom.sources.tables import Sources


@dataclass(frozen=True)
class ForeignKey:
    """Keys in the child log ``referring``, filtered by ``only``, must exist in the parent table ``referred``."""

    name: str
    referring: str
    referred: str
    only: Column | bool = True


def source_orphans(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find orphaned foreign keys in the sources, which the fact tables would silently leave unmatched."""
    is_pageview = F.col("event_table_name") == settings.pageview_event
    checks_by_key = {
        "session_id": [
            ForeignKey("event_session", "all_events", "sessions"),
            ForeignKey("pageview_session", "pageviews", "sessions"),
        ],
        "user_id": [ForeignKey("session_user", "sessions", "users")],
        "event_id": [
            ForeignKey("pageview_event", "pageviews", "all_events"),
            ForeignKey("event_pageview", "all_events", "pageviews", only=is_pageview),
        ],
    }
    return union_all(
        find_orphan_keys(Sources(spark, data_dir), key, checks)
        for key, checks in checks_by_key.items()
    )


def find_orphan_keys(
    sources: Sources, key: str, checks: Sequence[ForeignKey]
) -> DataFrame:
    """Return the non-null values of ``key`` that fail each check, with their row count and first sync time.

    A single aggregation over all tables replaces one anti join per check, and partially aggregates skewed keys
    in any table before the shuffle.
    """
    source_names = dict.fromkeys(
        name for check in checks for name in (check.referring, check.referred)
    )
    records = union_all(
        sources.raw(name).withColumn("source", F.lit(name)) for name in source_names
    ).dropna(subset=[key])

    def build_check_result(check: ForeignKey) -> Column:
        is_child_row = (F.col("source") == check.referring) & check.only
        return F.struct(
            F.lit(check.name).alias("check_name"),
            F.col(key).alias("missing_id"),
            F.count_if(is_child_row).alias("row_count"),
            F.min(F.when(is_child_row, F.col("synced_at"))).alias("first_synced_at"),
            F.bool_or(F.col("source") == check.referred).alias("is_known"),
        )

    results = records.groupBy(key).agg(
        F.array(*map(build_check_result, checks)).alias("findings")
    )
    return (
        results.select(F.inline("findings"))
        .filter((F.col("row_count") > 0) & ~F.col("is_known"))
        .drop("is_known")
    )
