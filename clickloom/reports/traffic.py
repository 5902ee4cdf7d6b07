"""Traffic and conversion reports by channel, location and campaign."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.attribution.journeys import build_touchpoints
from clickloom.functions.channels import channel
from clickloom.functions.times import WEEK, days_between, timestamp, truncate_to_week
from clickloom.identity.resolution import get_latest_migrations, resolve_users
from clickloom.operators.joins import lookup, union_all
from clickloom.scratch import materialize_checkpoint
from clickloom.settings import DEFAULTS, Settings
from clickloom.sources.tables import Sources

LOCATION_KEYS = ["country", "region", "city"]
CAMPAIGN_WEEK_KEYS = ["week", "utm_source", "utm_medium", "utm_campaign"]


def channel_conversion_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report sessions, users and converting sessions per marketing channel and week."""
    sessions = build_touchpoints(Sources(spark, data_dir), settings)
    report = sessions.groupBy("channel", truncate_to_week("time").alias("week")).agg(
        *_traffic_aggregates()
    )
    return report.withColumn(
        "conversion_rate", F.col("conversions") / F.col("session_count")
    )


def geo_session_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report sessions, users and conversions by city (``level`` 3), region, country and in total (0).

    ``level`` distinguishes a null location from a subtotal row.
    """
    sessions = build_touchpoints(
        Sources(spark, data_dir), settings, attributes=LOCATION_KEYS
    )
    level = (len(LOCATION_KEYS) - F.bit_count(F.grouping_id())).alias("level")
    rolled_up = sessions.rollup(*LOCATION_KEYS).agg(level, *_traffic_aggregates())
    return rolled_up.select(
        "level", *LOCATION_KEYS, "session_count", "user_count", "conversions"
    )


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly sessions, acquired users, orders and revenue per campaign, including untagged traffic."""
    sources = Sources(spark, data_dir)
    sessions = sources.clean("sessions").withColumn("week", truncate_to_week("time"))
    orders = (
        sources.clean("order_events")
        .groupBy("user_id", "session_id")
        .agg(F.count("*").alias("orders"), F.sum("revenue_cents").alias("revenue"))
    )
    first_touch = F.min_by(
        F.struct(*CAMPAIGN_WEEK_KEYS), F.struct("time", "session_id")
    )
    first_sessions = (
        sessions.groupBy("user_id")
        .agg(first_touch.alias("by"))
        .select("by.*", F.lit(True).alias("is_debut"))
    )
    combined = union_all(
        [sessions.join(orders, ["user_id", "session_id"], "left"), first_sessions]
    )
    return combined.groupBy(*CAMPAIGN_WEEK_KEYS).agg(
        F.count("session_id").alias("session_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.count("is_debut").alias("first_sessions"),
        F.zeroifnull(F.sum("orders")).alias("order_count"),
        F.zeroifnull(F.sum("revenue")).alias("revenue_cents"),
    )


def acquisition_channel_value(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    horizon: timedelta = 4 * WEEK,
) -> DataFrame:
    """Report revenue within ``horizon`` of each user's first session, by that session's week and channel.

    Identities are resolved first so that a purchase after login is attributed to the anonymous first session.
    ``is_new`` is false for users who joined before the log's first day and so were not acquired by that session.
    ``observed_days`` is the observation period of the cohort's most recently acquired user, and ``is_complete``
    indicates whether it covers the horizon. Only complete cohorts are comparable.
    """
    sources = Sources(spark, data_dir)
    migrations = get_latest_migrations(sources.raw("user_migrations"))
    sessions = resolve_users(
        sources.clean("sessions", channel=channel(settings.own_domain)), migrations
    )
    first_channel = F.min_by("channel", F.struct("time", "session_id")).alias("channel")
    first_sessions = materialize_checkpoint(
        sessions.groupBy("user_id").agg(F.min("time").alias("arrived"), first_channel)
    )
    join_dates = (
        resolve_users(sources.raw("users"), migrations)
        .groupBy("user_id")
        .agg(F.min("joindate").alias("joined"))
    )
    first_sync, last_sync = map(timestamp, sources.sync_span("sessions"))
    is_new = ~(F.to_date("joined") < F.to_date(first_sync)).eqNullSafe(True)

    acquired_at = F.col("arrived")
    revenue = F.zeroifnull(F.sum("revenue"))
    orders = resolve_users(sources.clean("order_events"), migrations)
    orders_in_horizon = lookup(
        orders,
        first_sessions,
        ["user_id"],
        "left_semi",
        F.col("time").between(acquired_at, acquired_at + horizon),
    )
    order_totals = orders_in_horizon.groupBy("user_id").agg(
        F.count("*").alias("orders"), F.sum("revenue_cents").alias("revenue")
    )
    return (
        first_sessions.join(order_totals, "user_id", "left")
        .join(join_dates, "user_id", "left")
        .groupBy(
            truncate_to_week(acquired_at).alias("cohort_week"),
            "channel",
            is_new.alias("is_new"),
        )
        .agg(
            F.count("*").alias("user_count"),
            F.count("orders").alias("buyer_count"),
            F.zeroifnull(F.sum("orders")).alias("order_count"),
            revenue.alias("revenue_cents"),
            (revenue / F.count("*")).alias("revenue_cents_per_user"),
            F.greatest(
                F.floor(days_between(F.max(acquired_at), last_sync)), F.lit(0)
            ).alias("observed_days"),
            (F.max(acquired_at) + horizon <= last_sync).alias("is_complete"),
        )
    )


def _traffic_aggregates() -> list[Column]:
    return [
        F.count("*").alias("session_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.count_if("converted").alias("conversions"),
    ]
