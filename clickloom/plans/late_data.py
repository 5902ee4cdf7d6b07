"""Incremental refreshes that use sync time instead of event time, so no late-arriving rows are missed."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators.joins import union_all
from clickloom.plans.builds import daily_totals
from clickloom.plans.facts import funnel_count_columns
from clickloom.plans.warehouse import EVENTS, FACTS, PAGEVIEWS, SESSIONS, Warehouse
from clickloom.settings import DEFAULTS, Settings
from clickloom.sources.exports import load_new_files
from clickloom.sources.tables import LOADED, LOADED_PREFIX, Sources, read_ingested_rows


def warehouse_late_data_refresh(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    settings: Settings = DEFAULTS,
    synced_before: datetime | None = None,
) -> DataFrame:
    """Update the facts to match a full rebuild, recomputing only the users affected by new syncs.

    Unlike a high-water mark refresh, this includes late rows and resequences users whose records move to another user.
    Each fact stores its own sync watermarks, so no date is needed. Returns the same totals as `warehouse_build_all`.
    """
    warehouse = Warehouse(spark, target_dir, settings)
    warehouse.catch_up_all(Sources(spark, data_dir, synced_before))
    return daily_totals(warehouse)


def warehouse_identity_refresh(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    settings: Settings = DEFAULTS,
    synced_before: datetime | None = None,
) -> DataFrame:
    """Refresh all three facts with resolved user IDs, applying new rows and new identity merges in one run.

    This is `warehouse_late_data_refresh` with ``resolve_identities`` enabled. Returns the values an identity merge
    can change for each stored row: its user ID, its sequence numbers and, for sessions, the order count.
    """
    warehouse = Warehouse(spark, target_dir, replace(settings, resolve_identities=True))
    warehouse.catch_up_all(Sources(spark, data_dir, synced_before))
    exprs_by_fact = {
        EVENTS: ["session_event_sequence AS sequence_num"],
        PAGEVIEWS: ["session_sequence_number AS sequence_num", "session_index"],
        SESSIONS: [
            "session_sequence_num AS sequence_num",
            f"nvl({funnel_count_columns(settings)[-1]}, 0) order_count",
        ],
    }
    return union_all(
        warehouse.fact(fact)
        .read()
        .selectExpr(
            f"'{fact.name}' AS fact", f"{fact.key} AS row_id", "user_id", *exprs
        )
        for fact, exprs in exprs_by_fact.items()
    )


def warehouse_build_from_exports(
    spark: SparkSession,
    export_dir: str,
    target_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest each export file once, build the three fact tables, and account for every exported row.

    Returns the ``loaded`` and ``quarantined`` source row counts per fact and day, alongside the fact's totals.
    """
    warehouse = Warehouse(spark, target_dir, settings)
    load_dir = f"{warehouse.target_dir}/sources"
    load_new_files(spark, export_dir, load_dir)
    warehouse.catch_up_all(Sources(spark, f"{LOADED_PREFIX}{load_dir}"))
    ingested = (
        read_ingested_rows(spark, load_dir, fact.source).selectExpr(
            f"'{fact.name}' AS fact", "date(time) AS day", "outcome"
        )
        for fact in FACTS
    )
    return (
        union_all([*ingested, daily_totals(warehouse)])
        .groupBy("fact", "day")
        .agg(
            F.count_if(F.col("outcome") == LOADED).alias("loaded"),
            F.count_if(F.col("outcome") != LOADED).alias("quarantined"),
            F.zeroifnull(F.sum("row_count")).alias("fact_rows"),
            F.zeroifnull(F.sum("flagged")).alias("flagged"),
        )
    )
