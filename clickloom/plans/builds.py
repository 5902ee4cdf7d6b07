"""Jobs that run full builds of the fact tables from the source data."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.values import flag
from clickloom.operators.joins import union_all
from clickloom.plans.facts import (
    prepare_events_for_counts,
    funnel_count_columns,
    with_funnel_counts,
)
from clickloom.plans.warehouse import EVENTS, FACTS, PAGEVIEWS, SESSIONS, Warehouse
from clickloom.quality.freshness import source_freshness
from clickloom.quality.keys import find_duplicate_keys, source_key_tests
from clickloom.session import run_concurrently
from clickloom.settings import DEFAULTS, Settings
from clickloom.sources.tables import Sources

FUNNEL_WITH_SIGN_UP = (
    "add_to_cart",
    "checkout_step_viewed",
    "account_created",
    "order_submitted",
)


def events_fact_build(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build and write the events fact: deduplicated events with session order, funnel position and conversion flag."""
    return (
        Warehouse(spark, target_dir, settings)
        .rebuild(EVENTS, Sources(spark, data_dir))
        .read()
    )


def pageview_sessions_fact_build(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build and write the pageviews fact: deduplicated pageviews with their gap-based session's key and bounds."""
    return (
        Warehouse(spark, target_dir, settings)
        .rebuild(PAGEVIEWS, Sources(spark, data_dir))
        .read()
    )


def sessions_fact_build(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build and write the sessions fact, first rebuilding the events fact that its funnel counts depend on."""
    warehouse = Warehouse(spark, target_dir, settings)
    sources = Sources(spark, data_dir)
    warehouse.rebuild(EVENTS, sources)
    return warehouse.rebuild(SESSIONS, sources).read()


def session_conversions_all_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return two conversion flags per session: one for any conversion event and one for funnel steps only."""
    sources = Sources(spark, data_dir)
    sessions = sources.latest("sessions").select("session_id", "user_id")
    all_events_settings = replace(settings, conversion_scope="all")
    events = prepare_events_for_counts(sources.raw("all_events"), all_events_settings)
    steps = zip(settings.funnel_events, funnel_count_columns(settings), strict=True)
    conversion_step_counts = [
        F.col(count_col)
        for name, count_col in steps
        if name in settings.conversion_events
    ]
    return with_funnel_counts(sessions, events, all_events_settings).select(
        "session_id",
        "user_id",
        "conversion_cnt",
        "is_conversion",
        flag(sum(conversion_step_counts, F.lit(0)) > 0).alias("is_funnel_conversion"),
    )


def funnel_change_full_refresh(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    settings: Settings = DEFAULTS,
    new_funnel: tuple[str, ...] = FUNNEL_WITH_SIGN_UP,
) -> DataFrame:
    """Rebuild the events and sessions facts for a new funnel and return each session's updated counts.

    A full rebuild is needed because an incremental refresh cannot add a column and would leave inactive users
    with stale funnel positions. If the target has no facts yet, they are first built with the funnel in ``settings``.
    """
    warehouse = Warehouse(spark, target_dir, settings)
    if not warehouse.fact(SESSIONS).exists:
        sessions_fact_build(spark, data_dir, warehouse.target_dir, settings)
    new_settings = replace(settings, funnel_events=new_funnel)
    sessions = sessions_fact_build(spark, data_dir, warehouse.target_dir, new_settings)
    return sessions.select(
        "session_id",
        "user_id",
        *funnel_count_columns(new_settings),
        "conversion_cnt",
        "is_conversion",
    )


def fact_unique_tests(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the facts and check that each is unique on its merge key, which detects events stored under two users."""
    warehouse = Warehouse(spark, target_dir, settings)
    warehouse.rebuild_all(Sources(spark, data_dir))
    return check_fact_keys(warehouse)


def warehouse_build_all(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    as_of: datetime,
) -> DataFrame:
    """Check the sources, build and test all three facts, and return daily totals per fact.

    Data quality results are written to ``source_key_tests``, ``source_freshness`` and ``fact_unique_tests``.
    Failed checks neither stop the build nor remove rows.
    """
    warehouse = Warehouse(spark, target_dir, settings)
    run_concurrently(
        spark,
        lambda: warehouse.table("source_key_tests").replace(
            source_key_tests(spark, data_dir)
        ),
        lambda: warehouse.table("source_freshness").replace(
            source_freshness(spark, data_dir, as_of=as_of)
        ),
        lambda: warehouse.rebuild_all(Sources(spark, data_dir)),
    )
    warehouse.table("fact_unique_tests").replace(check_fact_keys(warehouse))
    return daily_totals(warehouse)


def daily_totals(warehouse: Warehouse) -> DataFrame:
    """Count rows and distinct users per fact table and day.

    ``flagged`` counts conversion events, pageviews that start a session, and converting sessions.
    """
    flag_conditions = {
        EVENTS: F.col("is_conversion"),
        PAGEVIEWS: F.col("session_sequence_number") == 1,
        SESSIONS: F.col("is_conversion") == 1,
    }
    facts_df = union_all(
        warehouse.fact(fact)
        .read()
        .select(
            F.lit(fact.name).alias("fact"),
            F.to_date(fact.time).alias("day"),
            "user_id",
            condition.alias("flagged"),
        )
        for fact, condition in flag_conditions.items()
    )
    return facts_df.groupBy("fact", "day").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.count_if("flagged").alias("flagged"),
    )


def check_fact_keys(warehouse: Warehouse) -> DataFrame:
    """Return one key uniqueness result per fact table, and write duplicate keys to ``fact_key_failures``."""
    keys_by_fact = {
        fact.name: warehouse.fact(fact)
        .read()
        .select(F.col(fact.key).alias("key_value"))
        for fact in FACTS
    }
    duplicates = union_all(
        find_duplicate_keys(df, "key_value").withColumn("fact", F.lit(name))
        for name, df in keys_by_fact.items()
    )
    failures = warehouse.table("fact_key_failures").replace(duplicates).read()
    count_dfs = (
        df.agg(F.count("*").alias("size")).withColumn("fact", F.lit(name))
        for name, df in keys_by_fact.items()
    )

    row_count = F.sum("size")
    failing_keys = F.count("key_value")
    failing_rows = F.zeroifnull(F.sum("row_count"))
    return (
        union_all([failures, *count_dfs])
        .groupBy("fact")
        .agg(
            row_count.alias("row_count"),
            (row_count - failing_rows + failing_keys).alias("key_count"),
            failing_keys.alias("failures"),
            failing_rows.alias("failing_rows"),
            (failing_keys == 0).alias("passed"),
        )
    )
