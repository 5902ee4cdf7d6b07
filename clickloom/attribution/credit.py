"""Rule-based attribution models."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.attribution.journeys import (
    TOUCH_ORDER,
    filter_to_converting_users,
    aggregate_touchpoints_per_conversion,
    build_touchpoints,
    with_conversion_flag,
)
from clickloom.functions.channels import DIRECT, channel_names
from clickloom.functions.times import WEEK
from clickloom.functions.values import unpivot_values
from clickloom.identity.resolution import get_latest_migrations, resolve_users
from clickloom.operators.joins import union_all
from clickloom.operators.time_windows import (
    TimedRows,
    window_max,
    look_ahead,
    look_back,
    window_min,
    total,
)
from clickloom.scratch import materialize_checkpoint
from clickloom.settings import DEFAULTS, Settings
from clickloom.sources.tables import Sources


def attribution_first_last_touch(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute conversions to channels by first touch, last touch and last non-direct touch."""
    sessions = materialize_checkpoint(
        build_touchpoints(Sources(spark, data_dir), settings)
    )
    touchpoint = F.struct(*TOUCH_ORDER, "channel")
    models = {
        "first_touch": window_min(touchpoint),
        "last_touch": window_max(touchpoint),
        "last_non_direct": window_max(F.when(F.col("channel") != DIRECT, touchpoint)),
    }
    channel_by_model = {
        model: F.coalesce(F.col(model)["channel"], F.lit(DIRECT)) for model in models
    }
    unpivoted_channels = unpivot_values(channel_by_model).alias("model", "channel")
    journeys = aggregate_touchpoints_per_conversion(
        filter_to_converting_users(sessions), settings, **models
    )
    attributions = union_all(
        [journeys.select(unpivoted_channels), sessions.select("channel")]
    )
    return attributions.groupBy("channel").agg(
        *(F.count_if(F.col("model") == model).alias(model) for model in models)
    )


def attribution_shapley(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute conversions to channels by Shapley value.

    A coalition's value is the number of conversions touched only by its channels. The Shapley value then
    splits each conversion evenly among its distinct channels, so there is no need to enumerate coalitions.
    """
    sessions = filter_to_converting_users(
        materialize_checkpoint(build_touchpoints(Sources(spark, data_dir), settings))
    )
    channel_aggs = {
        f"channel_{index}": window_max(F.when(F.col("channel") == name, name))
        for index, name in enumerate(channel_names(settings.own_domain))
    }
    coalitions = (
        aggregate_touchpoints_per_conversion(sessions, settings, **channel_aggs)
        .groupBy(*channel_aggs)
        .count()
    )
    channels = F.array_compact(F.array(*channel_aggs))
    conversions = F.col("count")
    return (
        coalitions.select(
            F.explode(channels).alias("channel"),
            F.size(channels).alias("size"),
            conversions,
        )
        .groupBy("channel")
        .agg(
            F.sum(conversions).alias("conversions_touched"),
            F.sum(F.when(F.col("size") == 1, conversions).otherwise(0)).alias(
                "sole_conversions"
            ),
            F.sum(conversions / F.col("size")).alias("credit"),
        )
    )


def attribution_multi_touch_revenue(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    half_life: timedelta = WEEK,
) -> DataFrame:
    """Attribute each order's revenue to the user's preceding traffic sources, using linear and time-decay models.

    A look-back window computes each order's total touchpoint weight. A look-ahead window then sums each
    touchpoint's share of subsequent orders, which avoids a pairwise join of orders and touchpoints.
    """
    sources = Sources(spark, data_dir)
    window = settings.attribution_window
    utm_columns = ["utm_source", "utm_medium"]
    sessions = TimedRows(
        materialize_checkpoint(
            sources.clean("sessions").select("user_id", *TOUCH_ORDER, *utm_columns)
        ),
        "session_id",
    )
    revenue = F.zeroifnull("revenue_cents").alias("revenue")
    orders = TimedRows(
        sources.clean("order_events").select("user_id", "time", "event_id", revenue),
        "event_id",
    )
    weight_aggs = {"touches": total(F.lit(1)), "weight": total(F.lit(1), half_life)}
    weighted_orders = look_back(orders, sessions, ["user_id"], window, **weight_aggs)
    attributable_orders = TimedRows(
        materialize_checkpoint(weighted_orders.filter(F.col("touches").isNotNull())),
        "event_id",
    )
    share_aggs = {
        "linear_orders": total(1 / F.col("touches")),
        "linear_revenue_cents": total(F.col("revenue") / F.col("touches")),
        "decay_revenue_cents": total(F.col("revenue") / F.col("weight"), half_life),
    }
    credited_sessions = look_ahead(
        sessions, attributable_orders, ["user_id"], window, **share_aggs
    ).filter(F.col("linear_orders").isNotNull())
    return credited_sessions.groupBy(*utm_columns).agg(
        *(F.sum(name).alias(name) for name in share_aggs)
    )


def cross_device_conversions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count conversions by first-touch and converting device type, after identity resolution.

    ``stitched`` counts the journeys that rely on identity stitching: their touchpoints had multiple user ids.
    """
    sources = Sources(spark, data_dir)
    latest_migrations = get_latest_migrations(sources.raw("user_migrations"))
    sessions = with_conversion_flag(
        resolve_users(
            sources.clean("sessions").select("user_id", *TOUCH_ORDER, "device_type"),
            latest_migrations,
        ),
        resolve_users(
            sources.events_named(settings.session_conversion_events), latest_migrations
        ),
    )
    journeys = aggregate_touchpoints_per_conversion(
        filter_to_converting_users(materialize_checkpoint(sessions)),
        settings,
        first=window_min(F.struct(*TOUCH_ORDER, "device_type")),
        least_id=window_min(F.col("source_user_id")),
        greatest_id=window_max(F.col("source_user_id")),
    )
    first_device = F.col("first.device_type").alias("first_device_type")
    return journeys.groupBy(
        first_device, F.col("device_type").alias("conversion_device_type")
    ).agg(
        F.count("*").alias("conversions"),
        F.count_if(F.col("least_id") != F.col("greatest_id")).alias("stitched"),
    )
