"""User profile, activity and retention reports. Identity resolution is not applied."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickloom.attribution.journeys import (
    build_touchpoints,
    get_sessions_through_first_conversion,
)
from clickloom.functions.times import MICROSECOND, days_between, truncate_to_week
from clickloom.operators.time_windows import TimedRows, look_ahead, total
from clickloom.operators.timeline import MIN, row_number, running_aggregate
from clickloom.scratch import materialize_checkpoint
from clickloom.settings import DEFAULTS, Settings
from clickloom.sources.tables import Sources

ROLLING_DAYS = (1, 7, 28)


def user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a user dimension with first traffic source, activity, orders and the latest non-null visitor type."""
    sources = Sources(spark, data_dir)
    visitor_type = F.col("gtm_user_data_visitor_type")
    sort_key = F.when(visitor_type.isNotNull(), F.struct("time", "event_id"))
    aggregates_by_log = {
        "sessions": [
            F.count("*").alias("session_count"),
            F.min("time").alias("first_session_time"),
            F.max("time").alias("last_session_time"),
            F.min_by("utm_source", F.struct("time", "session_id")).alias(
                "first_utm_source"
            ),
        ],
        "pageviews": [
            F.count("*").alias("pageview_count"),
            F.max_by(visitor_type, sort_key).alias("visitor_type"),
        ],
        "order_events": [
            F.count("*").alias("order_count"),
            F.sum("revenue_cents").alias("revenue_cents"),
        ],
    }
    summary = sources.raw("users")
    for log, aggregates in aggregates_by_log.items():
        summary = summary.join(
            sources.clean(log).groupBy("user_id").agg(*aggregates), "user_id", "left"
        )
    metric_cols = ["session_count", "pageview_count", "order_count", "revenue_cents"]
    attribute_cols = [
        "first_session_time",
        "last_session_time",
        "first_utm_source",
        "visitor_type",
    ]
    return summary.fillna(0, metric_cols).select(
        "user_id", "identity", "joindate", *metric_cols, *attribute_cols
    )


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each weekly cohort of new users with sessions in the cohort week and each later week."""
    sources = Sources(spark, data_dir)
    user_cohorts = (
        sources.raw("users")
        .select("user_id", truncate_to_week("joindate").alias("cohort_week"))
        .dropna()
    )
    user_weeks = (
        sources.clean("sessions")
        .select("user_id", truncate_to_week("time").alias("week"))
        .distinct()
    )
    week_offset = (F.datediff("week", "cohort_week") / 7).cast("int")
    active_counts = (
        user_weeks.join(user_cohorts, "user_id")
        .filter(week_offset >= 0)
        .groupBy("cohort_week", week_offset.alias("week_offset"))
        .agg(F.count("*").alias("active_users"))
    )
    cohort_sizes = user_cohorts.groupBy("cohort_week").agg(
        F.count("*").alias("cohort_size")
    )
    retention = (F.col("active_users") / F.col("cohort_size")).alias("retention")
    report = active_counts.join(cohort_sizes, "cohort_week")
    return report.select(
        "cohort_week", "week_offset", "cohort_size", "active_users", retention
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct active users per day and over trailing 7- and 28-day windows.

    For each report day, only a user's most recent active day is counted. This turns distinct counts into sums,
    so only a small aggregate by (day, days until the next active day) is exploded across the windows.
    """
    max_window_days = max(ROLLING_DAYS)
    user_days = (
        Sources(spark, data_dir)
        .clean("all_events")
        .select("user_id", F.to_date("time").alias("day"))
        .distinct()
    )
    next_active_day = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    days_until_next = F.least(
        F.datediff(next_active_day, "day"), F.lit(max_window_days)
    )
    gap_counts = (
        user_days.withColumn("days", days_until_next).groupBy("day", "days").count()
    )
    days_since_active = F.col("age")
    return (
        gap_counts.withColumn("age", F.explode(F.sequence(F.lit(0), F.col("days") - 1)))
        .groupBy(F.date_add("day", days_since_active).alias("day"))
        .agg(
            *(
                F.sum(F.when(days_since_active < days, F.col("count"))).alias(
                    f"users_{days}d"
                )
                for days in ROLLING_DAYS
            )
        )
        .filter(F.col("users_1d").isNotNull())
        .withColumn(
            "stickiness", F.col("users_1d") / F.col(f"users_{max_window_days}d")
        )
    )


def heavy_users(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """Rank the top users by event count, with their peak event rate, to detect bots and shared logins.

    ``peak_per_minute`` is the maximum event count in a sliding 60-second window, not in a clock minute.
    """
    sources = Sources(spark, data_dir)
    # The rollup's grand total sorts first, so a single pass returns it along with the top users.
    counts = sources.clean("all_events").rollup("user_id").count()
    top_user_counts = dict(
        counts.orderBy(F.desc("count"), "user_id").limit(top + 1).collect()
    )
    total_events = top_user_counts.pop(None, 0)

    top_user_events = sources.events_where(
        F.col("user_id").isin(*top_user_counts)
    ).select("event_id", "user_id", "session_id", "time")
    events = TimedRows(materialize_checkpoint(top_user_events), "event_id")
    events_with_rate = look_ahead(
        events,
        events,
        ["user_id"],
        timedelta(minutes=1) - MICROSECOND,
        rate=total(F.lit(1)),
    )
    return events_with_rate.groupBy("user_id").agg(
        F.array_position(F.lit(list(top_user_counts)), F.col("user_id"))
        .cast("int")
        .alias("user_rank"),
        F.count("*").alias("event_count"),
        F.try_divide(F.count("*"), F.lit(total_events)).alias("event_share"),
        F.count_distinct("session_id").alias("session_count"),
        F.count_distinct(F.to_date("time")).alias("active_days"),
        F.max("rate").alias("peak_per_minute"),
    )


def sessions_to_first_conversion(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the number of sessions and days to first conversion."""
    sessions = materialize_checkpoint(
        build_touchpoints(Sources(spark, data_dir), settings).drop("channel")
    )
    journeys = get_sessions_through_first_conversion(
        sessions, number=row_number(), began=running_aggregate(MIN, F.col("time"))
    )
    conversion_count = F.count_if("converted")
    return journeys.groupBy(F.col("number").cast("int").alias("session_number")).agg(
        F.count("*").alias("users_reaching"),
        conversion_count.alias("users_converting"),
        (conversion_count / F.count("*")).alias("conversion_rate"),
        F.avg(F.when(F.col("converted"), days_between("began", "time"))).alias(
            "avg_days"
        ),
    )
