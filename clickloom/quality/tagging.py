"""Validate event names and campaign tags against the configuration and channel rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.channels import UNATTRIBUTED, channel
from clickloom.functions.events import funnel_position, is_conversion
from clickloom.functions.text import (
    normalize_text,
    query_parameter,
    url_decoded,
    url_host,
)
from clickloom.operators.joins import union_all
from clickloom.settings import DEFAULTS, Settings
from clickloom.sources.tables import Sources

UTM_TAGS = ("utm_source", "utm_medium", "utm_campaign", "utm_term", "utm_content")


def funnel_config_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check the configured funnel and conversion event names against the data, and flag near misses.

    All other jobs match names exactly, so a ``near_miss`` in case or whitespace is silently left out of the funnel.
    """
    configured_names = list(
        dict.fromkeys(settings.funnel_events + settings.conversion_events)
    )
    events = Sources(spark, data_dir).raw("all_events")
    observed_and_configured = union_all(
        [
            events.select(F.col("event_table_name").alias("event_name"), "event_id"),
            spark.range(1, numPartitions=1).select(
                F.explode(F.lit(configured_names)).alias("event_name")
            ),
        ]
    )
    name = F.col("event_name")
    status = (
        F.when(
            name.isin(configured_names),
            F.when(F.col("event_count") > 0, "ok").otherwise("missing"),
        )
        .when(
            normalize_text(name).isin(
                *(normalize_text(F.lit(expected)) for expected in configured_names)
            ),
            "near_miss",
        )
        .otherwise("other")
    )
    counts = observed_and_configured.groupBy(name).agg(
        F.count_distinct("event_id").alias("event_count")
    )
    return counts.withColumns(
        {
            "funnel_position": funnel_position(name, settings.funnel_events),
            "is_conversion": is_conversion(name, settings.conversion_events),
            "status": status,
        }
    )


def utm_tag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse UTM tags from each session's landing page query string and list mismatches with the synced columns."""
    query = F.col("landing_page_query")
    tags = (
        F.struct(
            F.lit(tag).alias("tag"),
            query_parameter(query, tag).alias("raw"),
            F.col(tag).alias("stored_value"),
        )
        for tag in UTM_TAGS
    )
    return (
        Sources(spark, data_dir)
        .clean("sessions")
        .select("session_id", F.inline(F.array(*tags)))
        .select(
            "session_id",
            "tag",
            url_decoded(F.col("raw")).alias("parsed_value"),
            "stored_value",
        )
        .filter(~F.col("parsed_value").eqNullSafe(F.col("stored_value")))
    )


def unattributed_referrers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List referrer hosts and UTM tags that match no built-in channel rule, so that rules can be added."""
    unattributed = (
        Sources(spark, data_dir)
        .clean("sessions")
        .filter(channel(settings.own_domain) == UNATTRIBUTED)
    )
    return unattributed.groupBy(
        url_host(F.col("referrer")).alias("host"), "utm_source", "utm_medium"
    ).agg(
        F.count("*").alias("session_count"),
        F.count_distinct("user_id").alias("user_count"),
    )
