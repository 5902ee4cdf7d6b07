"""Landing page, navigation and exit reports. A page is a (``domain``, ``path``) pair; sessions are gap-based."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.times import epoch_seconds
from clickloom.operators.joins import lookup
from clickloom.operators.sessionize import aggregate_sessions, sessionize
from clickloom.operators.timeline import Timeline, next_row
from clickloom.scratch import materialize_checkpoint
from clickloom.settings import DEFAULTS, Settings
from clickloom.sources.tables import Sources

PAGE_KEYS = ["domain", "path"]


def landing_page_bounce(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report session count, bounce rate and session depth for each landing page."""
    pageviews = Sources(spark, data_dir).clean("pageviews")
    sessions = aggregate_sessions(
        pageviews,
        ["user_id"],
        settings.session_gap_seconds,
        entry=["event_id", *PAGE_KEYS],
    )
    bounces = F.count_if(F.col("size") == 1)
    return (
        sessions.select("entry.*", "size")
        .groupBy(*PAGE_KEYS)
        .agg(
            F.count("*").alias("session_count"),
            bounces.alias("bounces"),
            (bounces / F.count("*")).alias("bounce_rate"),
            F.avg("size").alias("avg_pageviews"),
        )
    )


def page_transitions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the site's navigation graph by counting page-to-page transitions within sessions."""
    from_keys = [f"from_{key}" for key in PAGE_KEYS]
    pageviews = (
        _build_user_timelines(spark, data_dir)
        .measure(next=next_row("time", *PAGE_KEYS))
        .rows
    )
    edges = materialize_checkpoint(
        pageviews.filter(_dwell_seconds(settings).isNotNull())
        .groupBy(
            *(F.col(key).alias(f"from_{key}") for key in PAGE_KEYS),
            *(F.col("next")[key].alias(f"to_{key}") for key in PAGE_KEYS),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("user_id").alias("user_count"),
        )
    )
    outgoing_totals = edges.groupBy(*from_keys).agg(
        F.sum("transitions").alias("departures")
    )
    share = F.col("transitions") / F.col("departures")
    return (
        lookup(edges, outgoing_totals, from_keys)
        .withColumn("share", share)
        .drop("departures")
    )


def page_dwell_and_exit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report views, dwell time and exit rate per page. A session's last view is an exit and has no dwell time."""
    timelines = _build_user_timelines(spark, data_dir).measure(next=next_row("time"))
    pageviews = sessionize(timelines, settings.session_gap_seconds).rows.withColumn(
        "dwell", _dwell_seconds(settings)
    )
    exits = F.count_if(F.col("dwell").isNull())
    return pageviews.groupBy(*PAGE_KEYS).agg(
        F.count("*").alias("pageview_count"),
        F.count_distinct("user_id", "session_index").alias("session_count"),
        exits.alias("exits"),
        (exits / F.count("*")).alias("exit_rate"),
        F.avg("dwell").alias("avg_dwell_seconds"),
    )


def _build_user_timelines(spark: SparkSession, data_dir: str) -> Timeline:
    pageviews = (
        Sources(spark, data_dir)
        .clean("pageviews")
        .select("user_id", "time", "event_id", *PAGE_KEYS)
    )
    return Timeline.of(pageviews, ["user_id"], ["time", "event_id"]).computed_once()


def _dwell_seconds(settings: Settings) -> Column:
    """Return whole seconds until the user's ``next`` pageview, or null if it is not in the same session."""
    gap_seconds = epoch_seconds("next.time") - epoch_seconds("time")
    return F.when(gap_seconds <= settings.session_gap_seconds, gap_seconds)
