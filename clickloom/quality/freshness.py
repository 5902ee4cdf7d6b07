"""Source freshness and sync quality checks."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.times import DAY, seconds_between, timestamp
from clickloom.operators.joins import union_all
from clickloom.sources.schemas import TRACKER_LOGS, record_id_column
from clickloom.sources.tables import Sources

LOADED_AT_COLUMNS = {
    "users": "last_modified",
    **dict.fromkeys(TRACKER_LOGS, "synced_at"),
}


def source_freshness(
    spark: SparkSession, data_dir: str, *, as_of: datetime, warn_after: timedelta = DAY
) -> DataFrame:
    """Flag sources that are empty or have received no data for longer than ``warn_after``.

    Age is measured against ``as_of`` rather than the system clock, so runs are reproducible.
    """
    sources = Sources(spark, data_dir)
    latest_loads = union_all(
        sources.raw(source).select(
            F.lit(source).alias("source"), F.max(column).alias("loaded_at")
        )
        for source, column in LOADED_AT_COLUMNS.items()
    )
    age = seconds_between("loaded_at", timestamp(as_of))
    status = F.when(age <= warn_after.total_seconds(), "pass").otherwise("warn")
    return latest_loads.withColumns({"age_seconds": age, "status": status})


def sync_delivery_profile(
    spark: SparkSession, data_dir: str, late_after: timedelta = DAY
) -> DataFrame:
    """Count duplicate, late and future-dated rows per sync day, since they affect deduplication and watermarks.

    Log rows with the same id, event time and sync time are exact duplicates, so no other column is read.
    """
    sources = Sources(spark, data_dir)
    records = union_all(
        sources.raw(log).select(
            F.lit(log).alias("source"),
            F.col(record_id_column(log)).alias("id"),
            "time",
            "synced_at",
        )
        for log in TRACKER_LOGS
    )
    sync_day = F.to_date("synced_at").alias("sync_day")
    delay = seconds_between("time", "synced_at")
    checks = {
        "late_rows": delay > late_after.total_seconds(),
        "future_rows": delay < 0,
        "untimed_rows": F.col("time").isNull(),
    }
    daily_stats = (
        records.groupBy(*records.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy("source", sync_day)
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(F.col("copies") - 1).alias("exact_repeats"),
            *(
                F.sum(F.when(condition, F.col("copies")).otherwise(0)).alias(name)
                for name, condition in checks.items()
            ),
            F.max(delay).alias("max_delay_seconds"),
        )
    )
    first_syncs = records.groupBy("source", "id").agg(
        F.min("synced_at").alias("synced_at")
    )
    new_id_counts = first_syncs.groupBy("source", sync_day).agg(
        F.count("*").alias("new_ids")
    )
    return (
        daily_stats.join(new_id_counts, ["source", "sync_day"], "left")
        .fillna(0, ["new_ids"])
        .select(
            "source",
            "sync_day",
            "row_count",
            "new_ids",
            "exact_repeats",
            *checks,
            "max_delay_seconds",
        )
    )
