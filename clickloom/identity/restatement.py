"""Apply identity merges to the stored pageviews fact table and flag the restated rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.times import from_iso, to_iso
from clickloom.identity.resolution import get_latest_migrations, resolve_users
from clickloom.operators.dedupe import get_latest_records
from clickloom.operators.joins import (
    among,
    materialize_distinct_keys,
    semi_join,
    union_all,
)
from clickloom.plans.facts import rename_pageview_columns, sessionize_pageviews
from clickloom.plans.warehouse import Warehouse
from clickloom.scratch import materialize_parquet
from clickloom.settings import DEFAULTS, Settings
from clickloom.sources.tables import Sources, filter_synced_since, filter_usable
from clickloom.storage.layouts import ByWeek
from clickloom.storage.merging import merge
from clickloom.storage.table import Table

SESSION_ASSIGNMENT_COLUMNS = ("user_id", "session_index", "session_sequence_number")


def identity_merge_refresh(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    settings: Settings = DEFAULTS,
    last_run: datetime | None = None,
) -> DataFrame:
    """Apply new identity merges and pageviews to the fact table and re-sessionize the affected users.

    If the table does not exist, it is first built using the migrations before ``last_run``, or all of them if unset.
    """
    sources = Sources(spark, data_dir)
    table = Warehouse(spark, target_dir).table("resolved_pageviews_fact")
    if not table.exists:
        metadata = {"sync_mark": to_iso(sources.sync_mark("pageviews"))}
        migrations = get_latest_migrations(
            Sources(spark, data_dir, last_run).migrations()
        )
        pageviews = sessionize_pageviews(
            resolve_users(
                rename_pageview_columns(sources.clean("pageviews")), migrations
            ),
            settings,
        )
        table.replace(
            pageviews.withColumn("restated", F.lit(False)),
            metadata,
            ByWeek("pageview_time"),
        )
    restate_pageviews(table, sources, settings)
    return table.read().select(
        "pageview_id", "source_user_id", *SESSION_ASSIGNMENT_COLUMNS, "restated"
    )


def restate_pageviews(
    table: Table, sources: Sources, settings: Settings = DEFAULTS
) -> Table:
    """Re-sessionize and upsert the pageviews of users who gain or lose rows.

    ``restated`` flags rows whose user ID, session index or sequence number has ever changed.
    """
    metadata = {"sync_mark": to_iso(sources.sync_mark("pageviews"))}
    target_df = table.read()
    source_df = filter_usable(sources.raw("pageviews"))
    migrations = materialize_parquet(get_latest_migrations(sources.migrations()))
    event_versions = semi_join(
        source_df,
        filter_synced_since(source_df, from_iso(table.note["sync_mark"])),
        ["event_id"],
    )
    incoming = materialize_parquet(
        resolve_users(
            rename_pageview_columns(get_latest_records(event_versions, ["event_id"])),
            migrations,
        )
    )
    existing = materialize_parquet(
        among(target_df, incoming.select("pageview_id")).select(*incoming.columns)
    )
    changed = materialize_parquet(incoming.subtract(existing))
    outdated = existing.subtract(incoming)

    user_mappings = target_df.select(
        "source_user_id", "user_id", F.col("user_id").alias("owner")
    ).distinct()
    reassignments = resolve_users(user_mappings, migrations).filter("owner != user_id")
    merged_users = reassignments.select(
        F.explode(F.array("owner", "user_id")).alias("user_id")
    )
    affected_users = materialize_distinct_keys(
        union_all([merged_users, changed, outdated]), ["user_id"]
    )

    histories = among(target_df, affected_users).withColumn(
        "_before", F.struct(*SESSION_ASSIGNMENT_COLUMNS)
    )
    retained = resolve_users(
        histories.join(changed, "pageview_id", "left_anti"), migrations
    )
    updates = changed.join(
        histories.select("pageview_id", "restated", "_before"), "pageview_id", "left"
    )
    is_restated = (
        F.col("restated") | (F.struct(*SESSION_ASSIGNMENT_COLUMNS) != F.col("_before"))
    ).eqNullSafe(True)
    upsert_df = sessionize_pageviews(
        union_all([retained, updates]), settings
    ).withColumn("restated", is_restated)
    upsert_df = materialize_parquet(upsert_df.drop("_before"))
    return merge(table, upsert_df, upsert_df.select("pageview_id"), metadata)
