"""Jobs that write events and pageviews in layouts suited to downstream consumers."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.times import timestamp
from clickloom.operators.pivot import discover_pivot_columns, pivot_counts
from clickloom.plans.facts import EVENT_COLUMNS, EVENT_COLUMN_RENAMES
from clickloom.plans.warehouse import EVENTS, FACTS, PAGEVIEWS, Warehouse
from clickloom.scratch import materialize_checkpoint
from clickloom.session import get_shuffle_partitions
from clickloom.settings import DEFAULTS, Settings
from clickloom.sources.tables import Sources
from clickloom.storage.catalog import create_database, publish
from clickloom.storage.layouts import DatasetLayout, Distributed
from clickloom.storage.merging import upsert_by_day


def warehouse_published_tables(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    settings: Settings = DEFAULTS,
    synced_before: datetime | None = None,
    database: str | None = None,
) -> DataFrame:
    """Refresh the three facts and publish them to the catalog so they can be queried without this library.

    Tables are named ``<database>.<fact>_fact``; the default database name is derived from the target path. Events are
    distributed by ID and sorted by time; pageviews and sessions are partitioned by ``day`` and clustered by ID.
    Returns per-session activity, queried through the published table names.
    """
    warehouse = Warehouse(spark, target_dir, replace(settings, fact_layout="published"))
    warehouse.for_each_fact(
        lambda fact: warehouse.refresh(fact, Sources(spark, data_dir, synced_before))
    )
    database = (
        database
        or f"clickloom_{sha256(warehouse.target_dir.encode()).hexdigest()[:12]}"
    )
    create_database(spark, database, f"{warehouse.target_dir}/catalog")
    for fact in FACTS:
        publish(warehouse.fact(fact), f"{database}.{fact.name}_fact")

    session_keys = ["session_id", "user_id"]
    sessions = spark.table(f"{database}.sessions_fact")
    for fact, entity in ((EVENTS, "event"), (PAGEVIEWS, "pageview")):
        aggregates = F.count("*").alias(f"{entity}_count"), F.max(fact.time).alias(
            f"last_{entity}_time"
        )
        sessions = sessions.join(
            spark.table(f"{database}.{fact.name}_fact")
            .groupBy(session_keys)
            .agg(*aggregates),
            session_keys,
            "left",
        )
    count_columns = ["event_count", "pageview_count"]
    sessions = sessions.fillna(0, count_columns)
    return sessions.select(
        *session_keys,
        "session_start_time",
        *count_columns,
        "last_event_time",
        "last_pageview_time",
    )


def pageviews_day_partitioned_upsert(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    *,
    last_run: datetime,
) -> DataFrame:
    """Upsert the pageviews synced since ``last_run`` into a table partitioned by day, and return daily counts.

    A missing table is first backfilled from earlier syncs. ``inserted`` counts the day's new pageviews and
    ``moved_in`` counts those moved from another day by a timestamp correction.
    """
    pageviews = Sources(spark, data_dir).raw("pageviews")
    is_new = F.col("synced_at") >= timestamp(last_run)
    table = Warehouse(spark, target_dir).table("pageviews_by_day")
    if not table.exists:
        upsert_by_day(table, pageviews.filter(~is_new), "event_id")
    before = table.scan().select("event_id", F.struct("day").alias("before"))
    after = upsert_by_day(table, pageviews.filter(is_new), "event_id").scan()

    was_stored = F.col("before").isNotNull()
    return (
        after.join(before, "event_id", "left")
        .groupBy("day")
        .agg(
            F.count("*").alias("pageview_count"),
            F.count_distinct("user_id").alias("user_count"),
            F.count_if(~was_stored).alias("inserted"),
            F.count_if(
                was_stored & ~F.col("before.day").eqNullSafe(F.col("day"))
            ).alias("moved_in"),
        )
    )


def events_distributed_sorted_table(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    distribution_key: str = "event_id",
    sort_key: str = "event_time",
    slices: int | None = None,
) -> DataFrame:
    """Write the latest version of each event, hash-distributed by ID and sorted by time for merges and range scans.

    ``slices`` defaults to the number of shuffle partitions, so the write can reuse the deduplication shuffle.
    """
    layout = Distributed(
        distribution_key, sort_key, slices or max(2, get_shuffle_partitions(spark))
    )
    table = Warehouse(spark, target_dir).table("events_distributed")
    return table.replace(_read_latest_events(spark, data_dir), layout=layout).scan()


def event_tables_split(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish one independently readable Parquet directory per event name, and return a catalog of them.

    The directories are the ``dataset`` partitions of ``events_by_name``. The stored ``event_catalog`` table maps
    each event name to its partition.
    """
    warehouse = Warehouse(spark, target_dir)
    layout = DatasetLayout("event_name", "event_time", "event_id")
    stored = (
        warehouse.table("events_by_name")
        .replace(_read_latest_events(spark, data_dir), layout=layout)
        .scan()
    )
    catalog = stored.groupBy("event_name", "dataset").agg(
        F.count("*").alias("event_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.count_if(F.col("session_id").isNull()).alias("sessionless"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
    return warehouse.table("event_catalog").replace(catalog).read().drop("dataset")


def session_event_pivot_discovered(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write per-session event counts pivoted on the event names in the data, and return per-column statistics."""
    events = (
        Sources(spark, data_dir)
        .clean("all_events")
        .dropna(subset=["session_id", "event_table_name"])
    )
    counts = materialize_checkpoint(
        events.groupBy("user_id", "session_id", "event_table_name").count()
    )
    columns = discover_pivot_columns(counts, "event_table_name")
    pivoted = pivot_counts(
        counts, ["user_id", "session_id"], "event_table_name", columns
    )
    stored = (
        Warehouse(spark, target_dir)
        .table("session_event_counts")
        .replace(pivoted)
        .read()
    )

    column_index = F.col("pos")
    event_count = F.col("col")
    return (
        stored.select(F.posexplode(F.array(*columns).cast("array<bigint>")))
        .groupBy(column_index)
        .agg(
            F.lit(list(columns.values()))
            .cast("array<string>")[column_index]
            .alias("event_name"),
            F.lit(list(columns))
            .cast("array<string>")[column_index]
            .alias("column_name"),
            F.sum(event_count).alias("event_count"),
            F.max(event_count).alias("max_per_session"),
            F.count_if(event_count > 0).alias("sessions_with"),
            F.count_if(event_count == 0).alias("sessions_without"),
        )
        .drop("pos")
    )


def _read_latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Sources(spark, data_dir)
        .latest("all_events")
        .withColumnsRenamed(EVENT_COLUMN_RENAMES)
        .select(*EVENT_COLUMNS)
    )
