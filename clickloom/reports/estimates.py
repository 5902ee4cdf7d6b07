"""Approximate reports built on mergeable sketches, whose size is independent of the row count."""

from __future__ import annotations

from datetime import datetime
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.channels import channel
from clickloom.functions.times import timestamp, truncate_to_week
from clickloom.functions.values import unpivot_values
from clickloom.reports.pages import PAGE_KEYS
from clickloom.reports.sessions import build_pageview_sessions
from clickloom.scratch import resolve_output_dir
from clickloom.settings import DEFAULTS, Settings
from clickloom.sources.tables import Sources, filter_usable
from clickloom.storage.table import Table

SKETCH_SIZE_LOG2 = 15
QUANTILE_ACCURACY = 10_000
DURATION_PERCENTILES = (50, 90, 99)


def approx_active_users(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    last_run: datetime | None = None,
) -> DataFrame:
    """Estimate daily, weekly and monthly active users from one stored HyperLogLog sketch per day.

    The standard error is about 0.6%. Sketches ignore duplicates, so the raw log needs no deduplication. If
    ``last_run`` is set and the target exists, only rows synced since then are read and merged into its sketches.
    """
    table = Table(spark, f"{resolve_output_dir(spark, target_dir)}/daily_user_sketches")
    events = filter_usable(Sources(spark, data_dir).raw("all_events"))
    if last_run and table.exists:
        new_sketches = _build_daily_sketches(
            events.filter(F.col("synced_at") >= timestamp(last_run))
        )
        daily_sketches = (
            new_sketches.union(table.read())
            .groupBy("day")
            .agg(F.hll_union_agg("users").alias("users"))
        )
    else:
        daily_sketches = _build_daily_sketches(events)
    stored_sketches = table.replace(daily_sketches).read()
    period_starts = {
        "day": F.col("day"),
        "week": truncate_to_week("day"),
        "month": F.trunc("day", "month"),
    }
    return (
        stored_sketches.select(
            unpivot_values(period_starts).alias("grain", "period_start"), "users"
        )
        .groupBy("grain", "period_start")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("user_estimate"),
            F.count("*").cast("int").alias("active_days"),
        )
    )


def approx_session_duration_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the weekly median and upper percentiles of pageview session duration, within 0.01% rank error."""
    probabilities = [percent / 100 for percent in DURATION_PERCENTILES]
    quantiles = F.percentile_approx(
        "duration_seconds", probabilities, QUANTILE_ACCURACY
    )
    sessions = build_pageview_sessions(Sources(spark, data_dir), settings)
    return sessions.groupBy(truncate_to_week("start_time").alias("week")).agg(
        F.count("*").alias("session_count"),
        *(
            quantiles[index].alias(f"p{percent}_seconds")
            for index, percent in enumerate(DURATION_PERCENTILES)
        ),
    )


def approx_heavy_pages(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find each week's most viewed pages with a frequent-items sketch.

    Every page with at least ``min_share`` of the week's views is returned, and none with less than half of that:
    the sketch error is under 10% of ``min_share``, and the filter threshold is 75% of it.
    """
    pageviews = Sources(spark, data_dir).clean("pageviews")
    page_schema = pageviews.select(*PAGE_KEYS).schema
    top_pages = F.call_function(
        "approx_top_k",
        F.to_json(F.struct(*PAGE_KEYS)),
        F.lit(ceil(2 / min_share)),
        F.lit(ceil(30 / min_share)),
    )
    return (
        pageviews.groupBy(truncate_to_week("time").alias("week"))
        .agg(top_pages.alias("leaders"), F.count("*").alias("week_pageviews"))
        .select(
            "week",
            "week_pageviews",
            F.inline("leaders").alias("page", "pageview_estimate"),
        )
        .filter(
            F.col("pageview_estimate") >= 0.75 * min_share * F.col("week_pageviews")
        )
        .withColumn("page", F.from_json("page", page_schema))
        .select("week", "page.*", "pageview_estimate", "week_pageviews")
    )


def approx_channel_overlap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the union and intersection user counts for each pair of channels, using theta sketches.

    The built-in rules define seven channels, so the pairs are formed from at most seven sketches.
    """
    sessions = Sources(spark, data_dir).clean(
        "sessions", channel=channel(settings.own_domain)
    )
    channel_sketches = sessions.groupBy("channel").agg(
        F.theta_sketch_agg("user_id", SKETCH_SIZE_LOG2).alias("users")
    )
    return (
        channel_sketches.agg(F.collect_list(F.struct("channel", "users")).alias("all"))
        .select("all", F.explode("all").alias("a"))
        .select(
            "a",
            F.explode(
                F.filter("all", lambda other: other["channel"] > F.col("a.channel"))
            ).alias("b"),
        )
        .select(
            F.col("a.channel").alias("channel_a"),
            F.col("b.channel").alias("channel_b"),
            F.theta_sketch_estimate(
                F.theta_union("a.users", "b.users", SKETCH_SIZE_LOG2)
            ).alias("either_estimate"),
            F.theta_sketch_estimate(F.theta_intersection("a.users", "b.users")).alias(
                "both_estimate"
            ),
        )
    )


def _build_daily_sketches(events: DataFrame) -> DataFrame:
    sketch = F.hll_sketch_agg("user_id", SKETCH_SIZE_LOG2)
    return events.groupBy(F.to_date("time").alias("day")).agg(sketch.alias("users"))
