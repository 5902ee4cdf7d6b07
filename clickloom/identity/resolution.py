"""Single-hop identity resolution: mapping anonymous user ids to identified ones using the migration log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators.dedupe import get_latest_records
from clickloom.operators.joins import lookup
from clickloom.plans.facts import EVENT_COLUMN_RENAMES
from clickloom.sources.tables import Sources


def filter_valid_migrations(migrations: DataFrame) -> DataFrame:
    """Keep migrations whose source and target ids are non-null and different."""
    return migrations.filter(F.col("from_user_id") != F.col("to_user_id"))


def get_latest_migrations(migrations: DataFrame) -> DataFrame:
    """Return the latest valid migration for each source id, breaking ties by the highest target id."""
    return get_latest_records(
        filter_valid_migrations(migrations), ["from_user_id"], ["time", "to_user_id"]
    )


def resolve_users(df: DataFrame, latest_migrations: DataFrame) -> DataFrame:
    """Set ``user_id`` to the original id's migration target, if any, and keep the original as ``source_user_id``."""
    if "source_user_id" not in df.columns:
        df = df.withColumn("source_user_id", F.col("user_id"))
    id_mapping = latest_migrations.select(
        F.col("from_user_id").alias("source_user_id"), "to_user_id"
    )
    joined_df = lookup(df, id_mapping, ["source_user_id"])
    return joined_df.withColumn("user_id", F.coalesce("to_user_id", "user_id")).drop(
        "to_user_id"
    )


def identity_resolved_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the user id on each event's latest record, whether it occurred before or after the migration."""
    sources = Sources(spark, data_dir)
    events = resolve_users(
        sources.latest("all_events"),
        get_latest_migrations(sources.raw("user_migrations")),
    )
    is_migrated = ~F.col("user_id").eqNullSafe(F.col("source_user_id"))
    return events.withColumnsRenamed(EVENT_COLUMN_RENAMES).select(
        "event_id",
        "user_id",
        "source_user_id",
        "session_id",
        "event_name",
        "event_time",
        is_migrated.alias("migrated"),
    )
